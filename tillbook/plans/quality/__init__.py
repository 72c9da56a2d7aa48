"""Data quality checks for documents and reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.documents import store_defects
from tillbook.operators import orders, profile, quality, summaries
from tillbook.sources.tables import read_documents, read_reports, read_table
from tillbook.sources.workspace import new_temp_location


def document_quality_counts(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store every defect that would break or distort a report, and count the documents per defect."""
    return store_defects(
        read_documents(spark, data_dir), location or new_temp_location(spark)
    )


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders, which the standard report double-counts, and show how the duplicates differ."""
    return quality.find_duplicate_orders(read_table(spark, data_dir, "json_orders"))


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in the documents to detect schema drift early."""
    return profile.profile_json_paths(read_documents(spark, data_dir))


def flat_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat export with the documents, returning missing, duplicate and mismatched orders."""
    return quality.reconcile_flat_orders(
        read_documents(spark, data_dir), read_table(spark, data_dir, "flat_orders")
    )


def report_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-check counts and totals for closed report rows that violate an accounting identity."""
    return summaries.summarize_identity_violations(read_reports(spark, data_dir))


def month_boundary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and refunds that would move to another month if their timestamps were converted to UTC."""
    return orders.times_that_change_month_in_utc(read_documents(spark, data_dir))


def tag_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags in use and the channel flags that each sets, including unintended matches."""
    return orders.summarize_tags(read_documents(spark, data_dir))
