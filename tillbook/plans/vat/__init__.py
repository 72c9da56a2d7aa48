"""Queries that load the VAT table and validate orders against it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.vat_table import VatTable
from tillbook.operators import vat_checks, vat_history, vat_ranges, vat_rates
from tillbook.plans.defaults import RATE_RUN_DATE
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import read_documents, read_rates, read_table
from tillbook.sources.workspace import materialize, new_temp_location


def vat_rates_initial_load(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Recreate the VAT table from its built-in postcode ranges and count the documents per range."""
    table = VatTable(spark, location or new_temp_location(spark))
    table.load_built_in()
    return vat_checks.count_documents_per_range(
        read_documents(spark, data_dir), table.read()
    )


def vat_rates_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RATE_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Load the submitted rates into an empty VAT table and report the reason for each rejected row."""
    table = VatTable(spark, location or new_temp_location(spark), run_date)
    return table.load(read_table(spark, data_dir, "vat_rate_changes"))


def vat_rates_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RATE_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Upsert valid rate changes into the stored VAT table, seeding it from the input rates on the first run."""
    table = VatTable(spark, location or new_temp_location(spark), run_date)
    if not table.rates.exists():
        table.rates.replace(read_rates(spark, data_dir))
    return table.merge(read_table(spark, data_dir, "vat_rate_changes"))


def vat_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each document's standard VAT rate by country and postcode."""
    return vat_checks.lookup_document_rates(
        read_documents(spark, data_dir), read_rates(spark, data_dir)
    )


def vat_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps in each country's postcode ranges, which the table's key doesn't prevent."""
    return vat_ranges.find_overlaps_and_gaps(read_rates(spark, data_dir))


def vat_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents with a matching rate per country and report why the rest are unmatched."""
    return vat_checks.compute_rate_coverage(
        read_documents(spark, data_dir), read_rates(spark, data_dir)
    )


def vat_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose charged rate differs from the VAT table's rate for their destination."""
    return vat_checks.find_mischarged_orders(
        read_documents(spark, data_dir), read_rates(spark, data_dir)
    )


def vat_due_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax charged with tax due by month and range, so special zones can be declared separately."""
    return vat_checks.tax_due_by_range(
        read_documents(spark, data_dir), read_rates(spark, data_dir)
    )


def vat_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and gross amount of orders whose rate would differ after merging the submitted changes."""
    rates_df = read_rates(spark, data_dir)
    merged_df = vat_rates.upsert_rates(
        rates_df, read_table(spark, data_dir, "vat_rate_changes")
    )
    return vat_checks.compute_rate_change_impact(
        read_documents(spark, data_dir), rates_df, materialize(merged_df)
    )


def vat_booked_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and tax net of refunds by month and range for each zone's VAT return."""
    return vat_checks.booked_amounts_by_range(
        read_documents(spark, data_dir), read_rates(spark, data_dir)
    )


def vat_rate_on_order_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RATE_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Store the VAT rate history and check each order against the rate in effect on its order date."""
    history_table = StoredTable(
        spark, f"{location or new_temp_location(spark)}/history"
    )
    changes_df = read_table(spark, data_dir, "vat_rate_changes")
    history_table.replace(
        vat_history.build_rate_history(
            read_rates(spark, data_dir), changes_df, run_date
        )
    )
    return vat_history.lookup_rates_as_of_order_date(
        read_documents(spark, data_dir), history_table.read()
    )
