"""Queries on orders and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import balances, exchanges, orders, revenue
from tillbook.plans.defaults import REPORT_MONTH
from tillbook.policy import HOME_CURRENCY
from tillbook.sources.tables import read_documents, read_table


def orders_month_preview(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH, limit: int = 100
) -> DataFrame:
    """Return up to `limit` flat orders for the given month."""
    return orders.preview_month(
        read_table(spark, data_dir, "flat_orders"), month, limit
    )


def raw_order_preview(
    spark: SparkSession, data_dir: str, *, limit: int = 1
) -> DataFrame:
    """Return up to `limit` raw rows for inspecting the document structure."""
    return read_table(spark, data_dir, "json_orders").limit(limit)


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's date, destination, currency, rate, channel flags, gateways and note."""
    return orders.headers(read_documents(spark, data_dir))


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's subtotal, shipping, tax, gross and net amounts before refunds."""
    return orders.extract_amounts(read_documents(spark, data_dir))


def shipping_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipping list prices, discounts and charges by month and shipping method."""
    return orders.shipping_discounts(read_documents(spark, data_dir))


def exchange_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to its original sale so that exchanges aren't counted as new sales."""
    return exchanges.find_original_sales(read_documents(spark, data_dir))


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's statement of orders and refunds, with a running balance."""
    return balances.customer_statements(read_documents(spark, data_dir))


def daily_sales_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales and refunds, with a month-to-date running total."""
    return balances.daily_sales_and_refunds(read_documents(spark, data_dir))


def sales_in_home_currency(
    spark: SparkSession, data_dir: str, *, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Convert each month's booked sales to `home_currency` at the average exchange rates implied by its orders."""
    return revenue.revenue_in_home_currency(
        read_documents(spark, data_dir), home_currency
    )


def product_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly net sales and refunds by product, with totals that reconcile to the corrected report."""
    return revenue.revenue_by_product(read_documents(spark, data_dir))
