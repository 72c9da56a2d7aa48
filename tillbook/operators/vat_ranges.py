"""Range joins between postcodes and VAT table ranges, which may overlap or have gaps.

Joining on country alone is skewed: a third of all orders would go to one task, and each would be
compared with every range for its country. Instead, ranges are exploded into the postcode bins they
span (the `block` column) and joined on country and bin.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tillbook.functions.postcodes import (
    MAX_POSTCODE_NUMBER,
    NUM_POSTCODE_BUCKETS,
    postcode_bucket,
)
from tillbook.operators.sizes import broadcast_within_limit, prepare_lookup_side
from tillbook.policy import LAST_POSTCODE, NO_POSTCODE

_COUNTRY = "shipping_country_code"
RANGE_COLUMNS = ("zip_ini", "zip_fin", "standard_rate")


def _explode_to_bins(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    bins = sequence(postcode_bucket(col(start_col)), postcode_bucket(col(end_col)))
    return intervals.withColumn("block", explode(bins)).withColumnRenamed(
        _COUNTRY, "block_country"
    )


def _binned_range_join(
    df: DataFrame,
    point_col: str,
    bins: DataFrame,
    start_col: str,
    end_col: str,
    how: str,
) -> DataFrame:
    same_bin = (col(_COUNTRY) == col("block_country")) & (
        postcode_bucket(col(point_col)) == col("block")
    )
    in_range = col(point_col).between(col(start_col), col(end_col))
    return df.join(bins, same_bin & in_range, how).drop("block_country", "block")


def join_matching_ranges(
    df: DataFrame, point_col: str, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every VAT range for its country that contains the value of `point_col`."""
    bins = _explode_to_bins(
        rates.select(_COUNTRY, *RANGE_COLUMNS), "zip_ini", "zip_fin"
    )
    return _binned_range_join(df, point_col, bins, "zip_ini", "zip_fin", how)


def join_matching_intervals(
    df: DataFrame,
    point_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    how: str,
) -> DataFrame:
    """Like `join_matching_ranges`, for a table of per-country [`start_col`, `end_col`] intervals of any size."""
    return _binned_range_join(
        df,
        point_col,
        prepare_lookup_side(_explode_to_bins(intervals, start_col, end_col)),
        start_col,
        end_col,
        how,
    )


def build_rate_zones(rates: DataFrame) -> DataFrame:
    """Split each listed country's postcode numbers into zones (`zone_from`, `zone_to`) at every range boundary.

    `ranges` is the number of ranges covering a zone. `zip_ini`, `zip_fin` and `standard_rate` come
    from the narrowest one, with ties broken by the lowest bounds, and are null for an uncovered zone.
    """

    def clamp(bound_col: str) -> Column:
        return least(
            greatest(bound_col, lit(NO_POSTCODE - 1)), lit(MAX_POSTCODE_NUMBER + 1)
        )

    boundaries = array(lit(NO_POSTCODE), clamp("zip_ini"), clamp("zip_fin") + 1)
    next_boundary = lead("zone_from").over(
        Window.partitionBy(_COUNTRY).orderBy("zone_from")
    )
    zones = (
        rates.select(_COUNTRY, explode(boundaries).alias("zone_from"))
        .withColumn("zone_to", least(next_boundary - 1, lit(MAX_POSTCODE_NUMBER)))
        .filter(col("zone_from").between(NO_POSTCODE, col("zone_to")))
    )
    width = (col("zip_fin").cast("decimal(20,0)") - col("zip_ini")).alias("width")
    return (
        join_matching_ranges(zones, "zone_from", rates, "left")
        .groupBy(*zones.columns)
        .agg(
            count("zip_ini").alias("ranges"),
            F.min(struct(width, *RANGE_COLUMNS)).alias("narrowest"),
        )
        .select(
            *zones.columns, "ranges", *(f"narrowest.{name}" for name in RANGE_COLUMNS)
        )
    )


def with_vat_range(
    orders: DataFrame, rates: DataFrame, postcode_col: str = "postcode_number"
) -> DataFrame:
    """Add the `build_rate_zones` columns for each row's zone, including the applicable VAT range.

    Zones don't overlap, so the join never fans out and `orders` may be a stream. `ranges` is null if
    the country is missing from the VAT table or the postcode number is null.
    """
    num_ranges, num_countries = rates.agg(count("*"), count_distinct(_COUNTRY)).first()
    bins = _explode_to_bins(build_rate_zones(rates), "zone_from", "zone_to")
    bins = broadcast_within_limit(
        bins, row_bound=2 * num_ranges + num_countries * NUM_POSTCODE_BUCKETS
    )
    return _binned_range_join(
        orders, postcode_col, bins, "zone_from", "zone_to", "left"
    )


def find_overlaps_and_gaps(rates: DataFrame) -> DataFrame:
    """Return each country's overlapping range pairs and the postcode intervals that no range covers."""
    # Two ranges overlap if and only if the later one starts within the earlier one.
    later_ranges = rates.select(
        _COUNTRY, *(col(name).alias(f"later_{name}") for name in RANGE_COLUMNS)
    )
    overlaps = (
        join_matching_ranges(later_ranges, "later_zip_ini", rates)
        .filter(array("zip_ini", "zip_fin") < array("later_zip_ini", "later_zip_fin"))
        .select(
            _COUNTRY,
            lit("overlap").alias("finding"),
            col("later_zip_ini").alias("zip_from"),
            least("zip_fin", "later_zip_fin").alias("zip_to"),
            (col("standard_rate") != col("later_standard_rate")).alias("rates_differ"),
        )
    )
    uncovered_zones = build_rate_zones(rates).filter(
        (col("ranges") == 0) & (col("zone_from") <= LAST_POSTCODE)
    )
    gaps = uncovered_zones.select(
        _COUNTRY,
        lit("gap").alias("finding"),
        col("zone_from").alias("zip_from"),
        least("zone_to", lit(LAST_POSTCODE)).alias("zip_to"),
    )
    return overlaps.unionByName(gaps, allowMissingColumns=True)
