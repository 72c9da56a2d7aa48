"""VAT rates with validity periods, for point-in-time checks against the rate on each order's date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from tillbook.operators.skew import last_per_key
from tillbook.operators.vat_ranges import join_matching_intervals
from tillbook.operators.vat_rates import (
    RATE_KEY,
    validation_error,
    normalized_rate_columns,
)
from tillbook.operators.versions import current_orders

_COUNTRY = "shipping_country_code"
_PERIOD_COLUMNS = ("zip_ini", "zip_fin", "valid_from", "valid_to", "standard_rate")


def build_rate_history(
    rates: DataFrame, changes: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per range and period [`valid_from`, `valid_to`); null is unbounded.

    Rows in `rates` have no start date. Each valid change starts a period on its date, defaulting to
    `run_date`. If a range has multiple changes on one day, the one with the highest `change_id` is used.
    """
    valid_changes = changes.filter(validation_error().isNull()).withColumns(
        normalized_rate_columns(run_date)
    )
    latest_changes = last_per_key(
        valid_changes, [*RATE_KEY, "updated_date"], ["change_id"]
    )
    period_starts = latest_changes.select(
        *RATE_KEY, col("updated_date").alias("valid_from"), "standard_rate"
    )
    periods = period_starts.unionByName(
        rates.select(*RATE_KEY, "standard_rate"), allowMissingColumns=True
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*RATE_KEY).orderBy("valid_from")
    )
    return periods.withColumn("valid_to", valid_to).select(_COUNTRY, *_PERIOD_COLUMNS)


def lookup_rates_as_of_order_date(
    documents: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each dated current order to the rate period effective on its order date, and flag rate mismatches.

    If multiple ranges match, the narrowest is used, then the lowest. If none do, the period and flag are null.
    """
    order_day = col("order_day")
    orders = current_orders(
        documents, "order_at", _COUNTRY, "postcode_number", "tax_rate"
    )
    dated_orders = orders.withColumn("order_day", col("order_at").cast("date")).filter(
        order_day.isNotNull()
    )
    is_effective = coalesce(col("valid_from") <= order_day, lit(True)) & coalesce(
        order_day < col("valid_to"), lit(True)
    )
    range_width = (col("zip_fin").cast("decimal(20,0)") - col("zip_ini")).alias("width")
    group_keys = ["order_id", "order_day", _COUNTRY]
    return (
        join_matching_intervals(
            dated_orders, "postcode_number", history, "zip_ini", "zip_fin", "left"
        )
        .groupBy(*group_keys, col("tax_rate").alias("charged_rate"))
        .agg(
            F.min(when(is_effective, struct(range_width, *_PERIOD_COLUMNS))).alias(
                "period"
            )
        )
        .select(
            *group_keys, *(f"period.{name}" for name in _PERIOD_COLUMNS), "charged_rate"
        )
        .withColumn("rate_differs", col("charged_rate") != col("standard_rate"))
    )
