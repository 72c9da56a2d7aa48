"""Sketches, heavy hitters and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from tillbook.operators.report import MONTH, sum_shown_amounts
from tillbook.operators.skew import null_safe_join
from tillbook.sources.documents import parse_orders
from tillbook.sources.workspace import materialize

_COUNTRY = "shipping_country_code"

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_buyers(documents: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per country and month, and per country over `all` months.

    The totals over all months merge the monthly sketches, so the documents are scanned only once.
    """
    id_cols = {"orders": "order_id", "customers": "customer_id"}
    monthly = (
        parse_orders(documents, _COUNTRY, "order_month")
        .filter("order_month is not null")
        .groupBy(_COUNTRY, "order_month")
        .agg(
            count("*").alias("documents"),
            *(
                hll_sketch_agg(column, _REGISTER_BITS).alias(name)
                for name, column in id_cols.items()
            ),
        )
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        # Force a union, because the estimate from an unmerged sketch depends on input row order.
        merged = hll_union_agg(sketch_col)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(sketch_col)

    periods = monthly.withColumn(
        "order_month", explode(array("order_month", lit("all")))
    )
    return periods.groupBy(_COUNTRY, "order_month").agg(
        F.sum("documents").alias("documents"), *map(estimate_cardinality, id_cols)
    )


def order_value_percentiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of gross per month and currency, clamped to the exact minimum and maximum."""
    group_keys = ["order_month", "payment_currency"]
    orders = parse_orders(documents, *group_keys, "gross")
    stats = orders.groupBy(*group_keys).agg(
        count("gross").alias("orders"),
        F.min("gross").alias("min_gross"),
        percentile_approx(
            "gross",
            [percentile / 100 for percentile in percentiles],
            _QUANTILE_ACCURACY,
        ).alias("estimates"),
        F.max("gross").alias("max_gross"),
    )
    # The sketch stores doubles, so rounding could put an estimate just outside the min/max range.
    estimates = [
        least(greatest(col("estimates")[index], "min_gross"), "max_gross").alias(
            f"p{percentile}"
        )
        for index, percentile in enumerate(percentiles)
    ]
    return stats.dropna(subset=[*group_keys, "min_gross"]).select(
        *group_keys, "orders", "min_gross", *estimates, "max_gross"
    )


def frequent_destinations(documents: DataFrame, support_denominator: int) -> DataFrame:
    """Return postcodes in at least 1 / `support_denominator` of documents with a known destination, with exact counts."""
    group_keys = [_COUNTRY, "postcode_number"]
    counts = (
        parse_orders(documents, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("documents"))
    )
    valid_counts = materialize(counts).filter(
        col(_COUNTRY).isNotNull() & (col("postcode_number") >= 0)
    )
    with_total = valid_counts.withColumn(
        "total_documents", valid_counts.agg(F.sum("documents")).scalar()
    )
    return with_total.filter(
        col("documents") * support_denominator >= col("total_documents")
    )


def sample_orders(report: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` orders uniformly from each month and currency of the report.

    The orders with the lowest seeded hashes are selected, so row order and task retries don't affect
    the sample. Spark applies the limit per task before the shuffle, so no task receives a whole stratum.
    """
    stratum_keys = [MONTH, "payment_currency"]
    population = materialize(
        report.groupBy(*stratum_keys, "order_id").agg(*sum_shown_amounts("gross"))
    )
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), *stratum_keys, "order_id"), "order_id"
    )
    selected = population.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_orders")
    )
    sample = null_safe_join(selected, stratum_sizes, stratum_keys, "inner")
    return sample.select(*stratum_keys, "order_id", "stratum_orders", "gross")
