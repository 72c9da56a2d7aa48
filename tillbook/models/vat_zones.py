"""Infer postcode ranges and their tax rates from the rates actually charged on orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.money import coalesce_to_zero
from tillbook.functions.postcodes import MAX_POSTCODE_NUMBER
from tillbook.operators.skew import with_next_value, with_running_total
from tillbook.operators.vat_ranges import join_matching_intervals, with_vat_range
from tillbook.operators.versions import current_orders
from tillbook.policy import LAST_POSTCODE, NO_POSTCODE, SALES_TAX_COUNTRY
from tillbook.sources.workspace import materialize_as_parquet

_COUNTRY = "shipping_country_code"


def charged_rates_by_postcode(documents: DataFrame) -> DataFrame:
    """Return the order count, most common `rate` and its frequency (`agree`) per country and full `postcode`.

    Orders without a postcode are grouped under postcode -1. Excludes orders that no VAT table row
    could match, and orders that have tax but no stated rate.
    """
    postcode = col("postcode_number")
    rate = col("tax_rate")
    is_valid = (
        col(_COUNTRY).rlike(r"^[A-Z]{2}\z") & postcode.isNotNull() & rate.between(0, 1)
    )
    rate_counts = (
        current_orders(documents, _COUNTRY, "postcode_number", "tax_rate", "tax")
        .filter(is_valid & ((rate > 0) | (coalesce_to_zero("tax") == 0)))
        .groupBy(
            _COUNTRY,
            postcode.alias("postcode"),
            rate.cast("decimal(5,4)").alias("rate"),
        )
        .agg(count("*").alias("agree"))
    )
    postcodes = rate_counts.groupBy(_COUNTRY, "postcode").agg(
        F.sum("agree").alias("orders"), F.max(struct("agree", "rate")).alias("most")
    )
    return postcodes.select(_COUNTRY, "postcode", "orders", "most.*")


def infer_zones(postcodes: DataFrame, min_orders: int) -> DataFrame:
    """Infer contiguous zones (`learnt_from`, `learnt_to`, `learnt_rate`) covering each country's postcodes.

    Consecutive postcodes with the same rate form a run. Runs with fewer than `min_orders` orders are
    treated as noise and merged into the surrounding zones. Each boundary is placed at the roundest number
    between the last postcode seen at one rate and the first at the next, since real boundaries fall on
    round numbers. Adjacent rows are looked up in evenly sized partitions to avoid skew by country.
    """
    runs = _find_supported_runs(postcodes, min_orders)
    run_pairs = with_next_value(
        runs.withColumn("run", struct("first", "rate")), [_COUNTRY], "run", "next"
    )
    rate_changes = run_pairs.filter("rate != next.rate").select(
        _COUNTRY,
        _roundest_between(col("last"), col("next.first")).alias("learnt_from"),
        "next.rate",
    )
    start = struct(lit(NO_POSTCODE).alias("at"), min_by("rate", "first").alias("rate"))
    end = struct(
        (greatest(F.max("last"), lit(LAST_POSTCODE)) + 1).alias("at"),
        lit(None).alias("rate"),
    )
    bounds = (
        run_pairs.groupBy(_COUNTRY)
        .agg(array(start, end).alias("ends"))
        .select(_COUNTRY, inline("ends"))
    )
    zones = with_next_value(
        rate_changes.union(bounds), [_COUNTRY], "learnt_from", "next"
    ).filter("next is not null")
    return zones.selectExpr(
        _COUNTRY, "learnt_from", "next - 1 as learnt_to", "rate as learnt_rate"
    )


def _find_supported_runs(postcodes: DataFrame, min_orders: int) -> DataFrame:
    with_sort_key = postcodes.withColumn(
        "place", struct((-col("postcode")).alias("descending"), "rate")
    )
    starts_run = (~col("rate").eqNullSafe(col("previous.rate"))).cast("int")
    flagged = with_next_value(
        with_sort_key, [_COUNTRY], "place", "previous"
    ).withColumn("starts_run", starts_run)
    return materialize_as_parquet(
        with_running_total(
            flagged.drop("place", "previous"),
            [_COUNTRY],
            ["postcode"],
            "starts_run",
            "run",
        )
        .groupBy(_COUNTRY, "run", "rate")
        .agg(
            F.min("postcode").alias("first"),
            F.max("postcode").alias("last"),
            F.sum("agree").alias("agree"),
        )
        .filter(col("agree") >= min_orders)
        .select(_COUNTRY, "first", "last", "rate")
    )


def _roundest_between(low: Column, high: Column) -> Column:
    """Return the number in the interval (`low`, `high`] with the most trailing zeros."""
    candidates = (
        high - high % 10**zeros
        for zeros in reversed(range(len(str(MAX_POSTCODE_NUMBER))))
    )
    return coalesce(*(when(number > low, number) for number in candidates))


def propose_ranges(
    documents: DataFrame, rates: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Propose VAT table rows by splitting the inferred zones at the table's existing boundaries.

    `finding` is `new_country` or `fills_gap` if the table has no rate, `other_rate` if it has a
    different one, and `confirmed` otherwise. It is `sales_tax` if sales tax was charged instead of VAT.
    `agreement` is the share of the range's `orders` that were charged the inferred rate at a postcode
    where it is the most common rate. These orders must outnumber the rest, and must do so by more than
    `min_orders` to contradict the table.
    """
    postcodes = materialize_as_parquet(charged_rates_by_postcode(documents))
    zones = infer_zones(postcodes, min_orders)
    postcode_zones = join_matching_intervals(
        postcodes, "postcode", zones, "learnt_from", "learnt_to", "inner"
    )
    inferred_rate = col("learnt_rate")
    finding = (
        when(col(_COUNTRY) == SALES_TAX_COUNTRY, "sales_tax")
        .when(isnull("ranges"), "new_country")
        .when(col("ranges") == 0, "fills_gap")
        .when(col("standard_rate") != inferred_rate, "other_rate")
        .otherwise("confirmed")
    )
    subranges = with_vat_range(postcode_zones, rates, "postcode").select(
        _COUNTRY,
        greatest("learnt_from", "zone_from").alias("zip_ini"),
        least("learnt_to", "zone_to").alias("zip_fin"),
        inferred_rate.alias("standard_rate"),
        col("standard_rate").alias("table_rate"),
        finding.alias("finding"),
        "orders",
        when(col("rate") == inferred_rate, col("agree")).otherwise(0).alias("agree"),
    )
    totals = subranges.groupBy(
        _COUNTRY, "zip_ini", "zip_fin", "standard_rate", "table_rate", "finding"
    ).agg(F.sum("orders").alias("orders"), F.sum("agree").alias("agree"))
    matches, orders = col("agree"), col("orders")
    margin = when(col("finding") == "other_rate", min_orders).otherwise(0)
    return (
        totals.filter(matches - (orders - matches) > margin)
        .withColumn("agreement", matches / orders)
        .drop("agree")
    )
