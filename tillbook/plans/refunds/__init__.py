"""Queries on refunds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import netting, refunds
from tillbook.plans.defaults import CLOSED_THROUGH, REPORT_MONTH
from tillbook.sources.tables import read_documents


def refund_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every refund with its amount, its tax and its month relative to the order month."""
    return refunds.ledger(read_documents(spark, data_dir))


def same_month_refund_transactions(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the refund transactions that a monthly report nets against orders from the same month."""
    return netting.netted_transactions(read_documents(spark, data_dir), month)


def same_month_refund_taxes(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the tax on each refund that a monthly report nets against an order from the same month."""
    return netting.netted_taxes(read_documents(spark, data_dir), month)


def same_month_refund_totals(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return each order's refund amount, tax, timestamps and operations as computed by the standard report."""
    return netting.netted_totals(read_documents(spark, data_dir), month)


def refund_double_count_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose refunds the standard report counts more than once, with the overcounted amount."""
    return netting.multiply_counted(read_documents(spark, data_dir))


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose refunds exceed the amount charged, which the report hides by clamping at zero."""
    return refunds.over_refunded(read_documents(spark, data_dir))


def refund_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which failed transactions the report includes and which transactions it excludes by currency."""
    return refunds.summarize_transaction_treatments(read_documents(spark, data_dir))


def top_refunded_orders(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the orders with the largest refunds in each month and currency."""
    return refunds.most_refunded(read_documents(spark, data_dir), places)


def refund_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each monthly sales cohort is refunded in the same month and in each later month."""
    return refunds.build_refund_cohorts(read_documents(spark, data_dir))


def refund_reserve_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    closing_month: str = CLOSED_THROUGH,
    horizon: int = 4
) -> DataFrame:
    """Estimate future refunds on recent months' sales for the month-end accrual."""
    return refunds.estimate_refund_reserve(
        refund_cohorts(spark, data_dir), closing_month, horizon
    )
