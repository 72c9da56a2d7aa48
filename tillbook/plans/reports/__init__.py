"""Queries that build, store, refresh and export monthly reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.close import ValidatedMonthlyClose
from tillbook.jobs.consolidate import consolidate
from tillbook.jobs.export import ReportExporter
from tillbook.jobs.refresh import IncrementalReportStore
from tillbook.jobs.reports import ReportStore
from tillbook.jobs.typed_orders import TypedOrderStore
from tillbook.operators import report
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import GROSS, MONTH, NET, TAX
from tillbook.operators.summaries import control_totals
from tillbook.plans.defaults import (
    CLOSE_BREAKDOWN,
    CLOSE_MONTHS,
    CLOSED_THROUGH,
    REPORT_MONTH,
    SUMMARY_MONTHS,
)
from tillbook.policy import CHANNEL_WORDS, EXCLUDED_CHANNEL, MAIN_MARKETS, Breakdown
from tillbook.sources.tables import read_documents, read_events, read_reports
from tillbook.sources.workspace import new_temp_location


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = REPORT_MONTH,
    mode: ReportMode = ReportMode.STANDARD,
    strict: bool = False,
    channel_words: Sequence[str] = CHANNEL_WORDS,
    in_reading_order: bool = False,
    table_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build and store a month's report: orders net of same-month refunds, plus refunds on other months' orders.

    With `strict`, a document that can't be fully parsed fails the build instead of only being recorded.
    With `table_name`, the stored reports can be queried from SQL under that name.
    """
    store = ReportStore(
        spark,
        location or new_temp_location(spark),
        table_name,
        Breakdown(channel_words),
    )
    store.build(read_documents(spark, data_dir), [month], mode, strict)
    return (
        store.in_reading_order(month) if in_reading_order else store.table.read([month])
    )


def monthly_report_from_typed_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = REPORT_MONTH,
    strict: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Load documents into a typed table partitioned by month, and build a report without scanning other months.

    The load is incremental: documents already loaded at `location` by an earlier run aren't parsed again.
    """
    location = location or new_temp_location(spark)
    order_store = TypedOrderStore(spark, f"{location}/typed")
    report_store = ReportStore(spark, location)
    order_store.load_new(read_documents(spark, data_dir))
    report_store.build(order_store.booked_in([month]), [month], strict=strict)
    return report_store.table.read([month])


def monthly_report_corrected(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return a month's booked amounts in corrected mode, counting each order and refund once."""
    return report.corrected_entries(read_documents(spark, data_dir), month)


def report_correction_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each month's standard and corrected totals into its two causes."""
    return report.correction_bridge(read_documents(spark, data_dir))


def month_close_run(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = REPORT_MONTH,
    mode: ReportMode = ReportMode.STANDARD,
    strict: bool = False,
    channel_words: Sequence[str] = CHANNEL_WORDS,
    excluded_word: str = EXCLUDED_CHANNEL,
    main_markets: Sequence[str] = MAIN_MARKETS,
    table_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Add a month's report to the closed months, then compute the year-to-date summary from the store."""
    breakdown = Breakdown(channel_words, excluded_word, main_markets)
    store = ReportStore(
        spark, location or new_temp_location(spark), table_name, breakdown
    )
    return store.close(
        read_documents(spark, data_dir),
        month,
        read_reports(spark, data_dir),
        mode,
        strict,
    )


def checked_close_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = CLOSE_MONTHS,
    table_name: str = "published_reports",
    mode: ReportMode = ReportMode.CORRECTED,
    strict: bool = False,
    channel_words: Sequence[str] = CLOSE_BREAKDOWN.channel_words,
    excluded_word: str = CLOSE_BREAKDOWN.excluded_word,
    main_markets: Sequence[str] = CLOSE_BREAKDOWN.main_markets,
    location: str | None = None,
) -> DataFrame:
    """Quarantine invalid orders, publish reports for the rest as `table_name`, and summarize it by channel."""
    job = ValidatedMonthlyClose(spark, location or new_temp_location(spark), table_name)
    job.publish(read_documents(spark, data_dir), months, mode, strict)
    return job.summary(months, Breakdown(channel_words, excluded_word, main_markets))


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | None = None,
    last: str | None = None,
    mode: ReportMode = ReportMode.STANDARD,
    strict: bool = False,
    table_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Backfill missing monthly reports from the documents, and return all booked amounts."""
    store = ReportStore(spark, location or new_temp_location(spark), table_name)
    store.backfill(read_documents(spark, data_dir), first, last, mode, strict)
    return store.table.read().select(
        "order_id", MONTH, report.row_kind(), "payment_currency", GROSS, TAX, NET
    )


def summary_from_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = SUMMARY_MONTHS[0],
    last: str = SUMMARY_MONTHS[-1],
    mode: ReportMode = ReportMode.STANDARD,
    strict: bool = False,
    table_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build, store and summarize monthly reports from order documents in a single job."""
    store = ReportStore(spark, location or new_temp_location(spark), table_name)
    return store.build_and_summarize(
        read_documents(spark, data_dir), first, last, mode, strict
    )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Apply the change feed to stored reports, rewriting only affected months, and return control totals."""
    store = IncrementalReportStore(spark, location or new_temp_location(spark))
    store.start(read_documents(spark, data_dir))
    store.refresh(read_events(spark, data_dir))
    return control_totals(store.table.read()).drop("report_rows", "orders")


def report_restatement(
    spark: SparkSession, data_dir: str, *, closed_through: str = CLOSED_THROUGH
) -> DataFrame:
    """Find orders that would restate closed months if their reports were rebuilt with the change feed applied."""
    return report.compute_restatement(
        read_documents(spark, data_dir), read_events(spark, data_dir), closed_through
    )


def report_sorted_export(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Export each closed month as sorted CSV files, and return the records read back from them."""
    exporter = ReportExporter(spark, location or new_temp_location(spark))
    exporter.replace(read_reports(spark, data_dir))
    return exporter.numbered_lines(*report.REPORT_SORT_COLUMNS)


def consolidate_monthly_tables(
    spark: SparkSession,
    folder: str,
    *,
    prefix: str = "sales",
    location: str | None = None,
) -> DataFrame:
    """Move a folder's tables `<prefix>_yyyyMM` into one table by month, and give its control totals."""
    table = consolidate(spark, folder, prefix, location or new_temp_location(spark))
    return control_totals(table.read()).drop("order_rows")
