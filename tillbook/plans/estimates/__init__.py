"""Queries for approximate statistics, sampling and machine learning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import sales_forecast, unusual_orders, vat_zones
from tillbook.models.refund_risk import RiskModelStore
from tillbook.operators import statistics
from tillbook.plans.defaults import FORECAST_MONTH, RISK_MONTHS
from tillbook.sources.tables import read_documents, read_rates, read_reports
from tillbook.sources.workspace import new_temp_location


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by country, per month and across all months."""
    return statistics.estimate_distinct_buyers(read_documents(spark, data_dir))


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles by month and currency, for use as review thresholds."""
    return statistics.order_value_percentiles(read_documents(spark, data_dir), percents)


def frequent_postcodes(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find destinations with a large share of all orders, where an incorrect VAT range costs the most."""
    return statistics.frequent_destinations(read_documents(spark, data_dir), one_in)


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of orders for auditing, stratified by closed month and currency."""
    return statistics.sample_orders(read_reports(spark, data_dir), size, seed)


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = RISK_MONTHS,
    location: str | None = None
) -> DataFrame:
    """Train a 60-day refund risk model on earlier orders, save it and score the orders in `months`."""
    model_store = RiskModelStore(spark, location or new_temp_location(spark))
    return model_store.train_and_score(read_documents(spark, data_dir), months)


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, *, month: str = FORECAST_MONTH
) -> DataFrame:
    """Forecast a month's daily gross sales per currency from prior history, alongside the actuals."""
    return sales_forecast.forecast_month(read_reports(spark, data_dir), month)


def unusual_order_scores(
    spark: SparkSession, data_dir: str, *, least_score: float = 0.25
) -> DataFrame:
    """Rank orders whose tax, shipping or refunds are outliers for their market, per month, for review."""
    return unusual_orders.rank_outliers(read_documents(spark, data_dir), least_score)


def vat_zones_from_orders(
    spark: SparkSession, data_dir: str, *, least_orders: int = 3
) -> DataFrame:
    """Infer postcode ranges and rates from the tax charged, and check whether the VAT table has them."""
    return vat_zones.propose_ranges(
        read_documents(spark, data_dir), read_rates(spark, data_dir), least_orders
    )
