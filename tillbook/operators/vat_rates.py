"""Validation and upsert logic for incoming VAT table rows.

Parquet doesn't enforce constraints, so they are checked here before anything is written.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    current_date,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.operators.skew import last_per_key
from tillbook.sources.tables import SCHEMAS

RATE_COLUMNS = tuple(SCHEMAS["vat_rates"])
RATE_KEY = ["shipping_country_code", "zip_ini", "zip_fin"]


def validation_error() -> Column:
    """Return the first row-level constraint that a rate violates, or null if it is valid."""
    has_null = array_contains(array(*map(isnull, [*RATE_KEY, "standard_rate"])), True)
    return (
        when(has_null, "null_value")
        .when(length("shipping_country_code") != 2, "bad_country")
        .when(F.abs(F.round("standard_rate", 4)) >= 10, "bad_rate")
        .when(col("zip_ini") > col("zip_fin"), "reversed_range")
    )


def find_violations(rates: DataFrame) -> DataFrame:
    """Return the keys of invalid or duplicate candidate rows, with the violation in `status`."""
    status = coalesce(F.min(validation_error()), when(count("*") > 1, "duplicate_key"))
    return (
        rates.groupBy(*RATE_KEY)
        .agg(status.alias("status"))
        .filter("status is not null")
    )


def normalized_rate_columns(run_date: date | None) -> dict[str, Column]:
    """Return the rate and date normalized for storage. A null date defaults to `run_date`, or else today."""
    default_date = (
        current_date() if run_date is None else lit(run_date.isoformat()).cast("date")
    )
    return {
        "standard_rate": F.round("standard_rate", 4).try_cast(
            SCHEMAS["vat_rates"]["standard_rate"]
        ),
        "updated_date": coalesce("updated_date", default_date),
    }


def with_load_status(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add their `status` for a load into an empty table: `loaded` or the rejection reason.

    If a range has several valid changes, the one with the lowest `change_id` is loaded.
    """
    valid_id = when(col("fault").isNull(), col("change_id"))
    is_first = col("change_id") == F.min(valid_id).over(Window.partitionBy(*RATE_KEY))
    status = coalesce("fault", when(is_first, "loaded").otherwise("duplicate_key"))
    return (
        changes.distinct()
        .withColumn("fault", validation_error())
        .withColumn("status", status)
        .drop("fault")
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with the error in `status`."""
    return (
        changes.withColumn("status", validation_error())
        .filter("status is not null")
        .distinct()
    )


def upsert_rates(
    rates: DataFrame, changes: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Upsert the latest valid change for each range into `rates` and add each range's `outcome`."""
    latest_changes = last_per_key(
        changes.filter(validation_error().isNull()), RATE_KEY, ["change_id"]
    )
    values = struct("standard_rate", "updated_date")
    updates = latest_changes.withColumns(normalized_rate_columns(run_date)).select(
        *RATE_KEY, values.alias("new")
    )
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        rates.select(*RATE_KEY, values.alias("old"))
        .join(updates, RATE_KEY, "full")
        .withColumn("merged", coalesce("new", "old"))
        .select(*RATE_KEY, "merged.*", outcome.alias("outcome"))
    )
