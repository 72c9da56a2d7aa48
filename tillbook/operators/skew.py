"""Joins, deduplication and window calculations that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lead,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from tillbook.sources.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on shared key columns, treating nulls as equal."""
    join_key = struct(*keys)
    keyed_right = right.withColumn("join_key", join_key).drop(*keys)
    return (
        left.withColumn("join_key", join_key)
        .join(keyed_right, "join_key", how)
        .drop("join_key")
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order` with nulls first. Each task shuffles one row per key."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order` with nulls first. Each task shuffles one row per key."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in rows.columns)
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of `amount_col` per key. `order` must be unique within a key.

    A regular window would send a hot key to a single task, so rows are range-partitioned and summed
    within each partition. Keys that span partitions then carry over their totals from earlier ones.
    """
    running_window = (
        Window.partitionBy("slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial = materialize(
        _range_partition(rows, keys, order).withColumn(
            output_col, F.sum(amount_col).over(running_window)
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        _partition_boundary_rows(partial, [*keys, *order, output_col])
        .withColumn(
            "carried",
            F.sum(when(col("is_last"), col(output_col))).over(preceding_window),
        )
        .filter(~col("is_last"))
    )
    return _apply_carryover(
        partial,
        carryover,
        keys,
        output_col,
        coalesce(col(output_col) + col("carried"), output_col, "carried"),
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next higher `value_col`, which must be unique per key. Partitioned like `with_running_total`."""
    lead_window = Window.partitionBy("slice", *keys).orderBy(value_col)
    partial = materialize(
        _range_partition(rows, keys, [value_col]).withColumn(
            output_col, lead(value_col).over(lead_window)
        )
    )
    carryover = (
        _partition_boundary_rows(partial, [*keys, value_col])
        .withColumn(
            "carried",
            lead(value_col).over(Window.partitionBy(*keys).orderBy("slice", "is_last")),
        )
        .filter("is_last")
    )
    return _apply_carryover(
        partial, carryover, keys, output_col, coalesce(output_col, "carried")
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order).withColumn(
        "slice", spark_partition_id()
    )


def _partition_boundary_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first and last row of each partition, distinguished by `is_last`."""
    row = struct(*columns)
    boundaries = rows.groupBy("slice").agg(array(F.min(row), F.max(row)).alias("edges"))
    exploded = boundaries.select("slice", posexplode("edges").alias("position", "edge"))
    return exploded.select("slice", (col("position") == 1).alias("is_last"), "edge.*")


def _apply_carryover(
    partial: DataFrame,
    carryover: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    # `carryover` has one row per partition, so the number of shuffle partitions bounds the broadcast size.
    lookup = broadcast(carryover.select("slice", *keys, "carried"))
    joined = null_safe_join(partial, lookup, ["slice", *keys], "left")
    return joined.withColumn(output_col, value).drop("slice", "carried")
