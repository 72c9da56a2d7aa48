"""Resolve exchange chains, in which each order replaces an earlier one."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillbook.operators.sizes import broadcast_within_limit, prepare_lookup_side
from tillbook.operators.versions import current_orders
from tillbook.sources.workspace import materialize, materialize_as_parquet

_HOPS_PER_PASS = 3


def find_original_sales(documents: DataFrame) -> DataFrame:
    """Find the root of each current order's exchange chain and the number of orders sharing that root.

    An order that replaces no known order is its own root. Orders in or leading into a cycle have no root.
    """
    raw_parent_id = col("replaces_order_id")
    parsed_parent_id = raw_parent_id.try_cast("bigint")
    parent = when(
        parsed_parent_id.cast("string") == raw_parent_id, parsed_parent_id
    ).alias("parent")
    current = current_orders(documents, "order_month", "replaces_order_id")
    orders = materialize(current.select("order_id", "order_month", parent))

    parent_refs = prepare_lookup_side(orders.select("order_id", "parent").dropna())
    parents = orders.select(
        col("order_id").alias("parent"), col("order_month").alias("root_month")
    )
    exchanges = resolve_roots(parents.join(parent_refs, "parent"))
    family_sizes = prepare_lookup_side(
        exchanges.dropna(subset="root_order_id")
        .groupBy("root_order_id")
        .agg((count("*") + 1).alias("family_orders"))
    )

    roots = orders.join(
        prepare_lookup_side(exchanges.select("order_id")), "order_id", "left_anti"
    ).select(
        "order_id",
        col("order_id").alias("root_order_id"),
        lit(0).alias("chain_depth"),
        col("order_month").alias("root_month"),
    )
    family_size = when(
        col("root_order_id").isNotNull(), coalesce("family_orders", lit(1))
    )
    return (
        roots.unionByName(exchanges)
        .join(family_sizes, "root_order_id", "left")
        .select(
            "order_id",
            "root_order_id",
            "chain_depth",
            family_size.alias("family_orders"),
            "root_month",
        )
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Traverse edges (`order_id`, `parent`, the parent's month as `root_month`) to each order's root.

    Uses pointer jumping: each pass extends every unresolved path by three known paths, so a chain of
    n edges takes about log4(n) passes. A pass resolves at least one order as long as any unresolved
    order has a root. Once a pass makes no progress, the remaining orders are in or lead into a cycle.
    """
    paths = materialize(
        edges.select(
            "order_id",
            col("parent").alias("ancestor"),
            lit(1).cast("bigint").alias("depth"),
            "root_month",
            lit(False).alias("finished"),
        )
    )
    edge_count = pending_count = paths.count()
    finished_dfs = []
    while pending_count:
        all_paths = reduce(DataFrame.unionByName, finished_dfs, paths)
        next_paths = broadcast_within_limit(
            all_paths.toDF(*(f"next_{name}" for name in all_paths.columns)), edge_count
        )
        extended_paths = materialize_as_parquet(
            reduce(_extend_paths, [next_paths] * _HOPS_PER_PASS, paths)
        )
        finished_dfs.append(extended_paths.filter("finished"))
        paths = extended_paths.filter("not finished")
        previous_count = pending_count
        pending_count = paths.count()
        if pending_count == previous_count:
            break

    is_finished = col("finished")
    return reduce(DataFrame.unionByName, finished_dfs, paths).select(
        "order_id",
        when(is_finished, col("ancestor")).alias("root_order_id"),
        when(is_finished, col("depth")).cast("int").alias("chain_depth"),
        when(is_finished, col("root_month")).alias("root_month"),
    )


def _extend_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path with its ancestor's path from `onward`. An ancestor without a path is a root."""
    at_root = col("next_order_id").isNull()
    return paths.join(onward, col("ancestor") == col("next_order_id"), "left").select(
        "order_id",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        when(at_root, col("root_month"))
        .otherwise(col("next_root_month"))
        .alias("root_month"),
        (at_root | col("next_finished")).alias("finished"),
    )
