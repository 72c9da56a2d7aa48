"""Batch and streaming queries that apply the change feed.

Each streaming query reads the files not yet processed for its location and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.documents import DocumentStore, store_history
from tillbook.plans.defaults import CLOSED_THROUGH
from tillbook.sources.tables import read_documents, read_events, read_rates, table_path
from tillbook.sources.workspace import new_temp_location
from tillbook.streaming.consumer import read_feed_stream, read_line_stream
from tillbook.streaming.ingest import DocumentIngest
from tillbook.streaming.monitors import FeedHealth, VatAlerts
from tillbook.streaming.orders import CurrentOrders, MonthlyTotals
from tillbook.streaming.refunds import ClosedMonthRefunds, RefundTransactions


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "order_updates"))


def document_upsert(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored documents, keeping the latest version of each non-deleted order."""
    store = DocumentStore(spark, location or new_temp_location(spark))
    store.start(read_documents(spark, data_dir))
    store.apply(read_events(spark, data_dir))
    return store.read()


def order_version_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store every order version with its validity period, and return the history without the raw JSON."""
    documents = read_documents(spark, data_dir)
    events = read_events(spark, data_dir)
    return store_history(documents, events, location or new_temp_location(spark)).drop(
        "raw_json"
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Maintain each order's latest state and amounts from the change feed."""
    return CurrentOrders(spark, location or new_temp_location(spark)).catch_up(
        _read_feed(spark, data_dir)
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Maintain live report totals, retracting an order's previous amounts when a newer version arrives."""
    return MonthlyTotals(spark, location or new_temp_location(spark)).catch_up(
        _read_feed(spark, data_dir)
    )


def stream_refund_transactions(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Maintain a ledger that records each refund transaction in the change feed exactly once."""
    return RefundTransactions(spark, location or new_temp_location(spark)).catch_up(
        _read_feed(spark, data_dir)
    )


def stream_closed_month_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    closed_through: str = CLOSED_THROUGH,
    location: str | None = None
) -> DataFrame:
    """Detect late-arriving refunds dated in a closed month, which make that month's report stale."""
    job = ClosedMonthRefunds(
        spark, location or new_temp_location(spark), closed_through
    )
    job.remember(read_documents(spark, data_dir))
    return job.catch_up(_read_feed(spark, data_dir))


def stream_vat_alerts(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming order version whose charged rate differs from the VAT table."""
    job = VatAlerts(
        spark, location or new_temp_location(spark), read_rates(spark, data_dir)
    )
    return job.catch_up(_read_feed(spark, data_dir))


def stream_feed_hourly(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Track hourly change feed metrics: volume, deletes, invalid documents and late arrivals."""
    return FeedHealth(spark, location or new_temp_location(spark)).catch_up(
        _read_feed(spark, data_dir)
    )


def ingest_document_files(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Ingest new JSON Lines files from `folder` into typed tables, and return counts of the stored records."""
    return DocumentIngest(spark, location or new_temp_location(spark)).catch_up(
        read_line_stream(spark, folder)
    )
