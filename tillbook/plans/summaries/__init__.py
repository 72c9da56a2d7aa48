"""Queries that aggregate closed monthly reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.reports import ReportStore
from tillbook.operators import balances, summaries
from tillbook.plans.defaults import SUMMARY_MONTHS
from tillbook.policy import CHANNEL_WORDS, EXCLUDED_CHANNEL, MAIN_MARKETS, Breakdown
from tillbook.sources.tables import read_reports


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = SUMMARY_MONTHS,
    channel_words: Sequence[str] = CHANNEL_WORDS,
    excluded_word: str = EXCLUDED_CHANNEL,
    main_markets: Sequence[str] = MAIN_MARKETS,
    from_store: bool = False,
) -> DataFrame:
    """Aggregate tax, gross and net by month, country, currency and channel, keeping minor markets separate.

    With `from_store`, `data_dir` is the location of an existing report store.
    """
    breakdown = Breakdown(channel_words, excluded_word, main_markets)
    if from_store:
        return ReportStore(spark, data_dir, breakdown=breakdown).summary(months)
    return summaries.sales_by_market(
        read_reports(spark, data_dir), months, breakdown=breakdown
    )


def sales_summary_bucketed(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = SUMMARY_MONTHS,
    main_markets: Sequence[str] = MAIN_MARKETS,
) -> DataFrame:
    """Return the sales summary with all countries outside the main markets grouped together."""
    return summaries.sales_by_market(
        read_reports(spark, data_dir),
        months,
        merge_other_markets=True,
        breakdown=Breakdown(main_markets=main_markets),
    )


def summary_subtotals(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] = SUMMARY_MONTHS
) -> DataFrame:
    """Aggregate sales per currency, with subtotals by market and by month and a grand total."""
    return summaries.sales_with_subtotals(read_reports(spark, data_dir), months)


def summary_month_columns(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] = SUMMARY_MONTHS
) -> DataFrame:
    """Pivot net sales to one row per market and currency and one column per month."""
    return summaries.pivot_net_sales(read_reports(spark, data_dir), months)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly net sales month over month and year over year."""
    return summaries.net_sales_growth(read_reports(spark, data_dir))


def gateway_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked gross by payment gateway and month, for reconciliation with provider statements."""
    return summaries.sales_by_gateway(read_reports(spark, data_dir))


def order_lifetime_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's remaining balance after all refunds in the closed months."""
    return balances.order_balances(read_reports(spark, data_dir))
