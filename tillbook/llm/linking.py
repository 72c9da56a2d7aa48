"""Find connected components by similarity within groups of any size, without materializing pairs.

Each task compares the members of one block and emits an edge from each member to the smallest id in its
component. Oversized groups are split into blocks, with a few anchor members replicated to every block to
connect them. Members that land in the group's largest component are resolved; only the remaining ones
are compared with the rest of the group. Cost is therefore linear for large sets of near duplicates, and
no connection is missed. Groups with many unresolved members are considered fragmented: comparing them
block by block would be quadratic, so the caller can supply a fallback to link them.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.components import find_connected_components
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

# Maps a block's payload (one tuple per column) to the index of the first member in each member's component.
ConnectFn = Callable[..., Iterable[int]]
# Takes `group` and `doc_id` for all members of some groups and links each `doc_id` to any smaller `root`.
LinkGroupsFn = Callable[[DataFrame], DataFrame]

_NUM_ANCHORS = 4
# A group is fragmented if the members outside its largest component fill more than this many blocks.
_MAX_UNRESOLVED_BLOCKS = 8
# A member counts as one extra row toward the block size for each multiple of this weight.
_WEIGHT_PER_ROW = 1024
_BATCH_ROWS = 65536
_BLOCK_KEY_COLUMNS = ("group", "block", "other_block")


def find_components_within_groups(
    members: DataFrame,
    payload: DataFrame,
    connect: ConnectFn,
    block_rows: int,
    link_fragmented: LinkGroupsFn | None = None,
) -> DataFrame:
    """Map each connected `doc_id` to its smaller `root`, as if `connect` had run on each group in full.

    `members` has `group`, `doc_id` and `weight` (the payload size). `payload` has `doc_id` and the
    columns passed to `connect`. `members` is read twice, so it should be materialized. Fragmented groups
    are passed to `link_fragmented`, if given, which must connect at least the members `connect` would.
    """
    members = members.select(
        "group", "doc_id", (1 + floor(col("weight") / _WEIGHT_PER_ROW)).alias("rows")
    )
    assignments = prepare_lookup_side(_assign_blocks(members, block_rows))
    components = find_connected_components(
        _compared(assignments.withColumn("other_block", lit(0)), payload, connect)
    )
    split_members = assignments.filter("is_split").select(*members.columns).distinct()
    if split_members.isEmpty():
        return components

    with_roots = materialize_as_parquet(
        split_members.join(components, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
    )
    unresolved_groups = prepare_lookup_side(
        _find_unresolved_groups(with_roots, block_rows)
    )
    is_fragmented = (
        col("loose") > _MAX_UNRESOLVED_BLOCKS if link_fragmented else lit(False)
    )
    num_fragmented, num_compact = unresolved_groups.agg(
        count_if(is_fragmented), count_if(~is_fragmented)
    ).first()
    pending_members = with_roots.join(unresolved_groups, "group")
    edges = components
    if num_compact:
        pair_assignments = prepare_lookup_side(
            _assign_block_pairs(pending_members.filter(~is_fragmented))
        )
        edges = edges.union(_compared(pair_assignments, payload, connect))
    if num_fragmented:
        edges = edges.unionByName(
            link_fragmented(
                pending_members.filter(is_fragmented).select("group", "doc_id")
            )
        )
    return (
        find_connected_components(edges)
        if num_compact or num_fragmented
        else components
    )


def find_component_roots(
    adjacency: np.ndarray,
    verify_edges: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Return the smallest index in each node's component, given an adjacency matrix of candidate edges.

    `verify_edges(node, neighbors)` selects the valid edges. Nodes that are already connected are skipped.
    """
    roots = np.arange(len(adjacency))
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            node = frontier.pop()
            neighbors = np.flatnonzero(adjacency[node] & unvisited)
            if verify_edges and len(neighbors):
                neighbors = neighbors[verify_edges(node, neighbors)]
            unvisited[neighbors], roots[neighbors] = False, root
            frontier.extend(neighbors)
    return roots


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("group", "doc_id"), num_blocks)


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    anchors = {
        f"anchor_{n}": min_by("doc_id", xxhash64("doc_id", lit(n)))
        for n in range(_NUM_ANCHORS)
    }
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("rows") / block_rows).alias("blocks"),
        *(anchor.alias(name) for name, anchor in anchors.items()),
    )
    num_blocks = col("blocks")
    is_anchor = col("doc_id").isin(*map(col, anchors))
    block_ids = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_hash_to_block(num_blocks))
    )
    with_stats = members.join(prepare_lookup_side(group_stats), "group")
    return with_stats.select(
        *members.columns,
        (num_blocks > 1).alias("is_split"),
        explode(block_ids).alias("block"),
    )


def _find_unresolved_groups(members: DataFrame, block_rows: int) -> DataFrame:
    """Return groups with more than one component.

    `main` is the largest component's root, `settled` is its block count, and `loose` is the block count
    of the remaining members.
    """
    component_sizes = members.groupBy("group", "root").agg(F.sum("rows").alias("rows"))
    groups = component_sizes.groupBy("group").agg(
        max_by("root", struct("rows", "root")).alias("main"),
        ceil(F.max("rows") / block_rows).alias("settled"),
        ceil((F.sum("rows") - F.max("rows")) / block_rows).alias("loose"),
    )
    return groups.filter("loose > 0")


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of members outside their group's largest component with every block in the group."""
    unresolved_blocks, resolved_blocks, own_block, partner_block = map(
        col, ("loose", "settled", "own", "partner")
    )
    is_unresolved = col("root") != col("main")
    return (
        members.withColumn(
            "own",
            when(is_unresolved, _hash_to_block(unresolved_blocks)).otherwise(
                unresolved_blocks + _hash_to_block(resolved_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    unresolved_blocks
                    + when(is_unresolved, resolved_blocks).otherwise(0)
                    - 1,
                )
            ),
        )
        .withColumns(
            {
                "block": least(own_block, partner_block),
                "other_block": greatest(own_block, partner_block),
            }
        )
        .select(*_BLOCK_KEY_COLUMNS, "doc_id")
    )


def _compared(placed: DataFrame, payload: DataFrame, connect: ConnectFn) -> DataFrame:
    """Return an edge from each member to the smallest id it is connected to within a block."""

    def find_block_edges(block: Iterable[tuple]) -> Iterator[tuple[int, int]]:
        ids, *columns = list(zip(*block))[len(_BLOCK_KEY_COLUMNS) :]
        return (
            (doc_id, ids[root_idx])
            for doc_id, root_idx in zip(ids, connect(*columns))
            if doc_id != ids[root_idx]
        )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )
        )
        edges = (
            edge
            for _, block in groupby(rows, itemgetter(slice(len(_BLOCK_KEY_COLUMNS))))
            for edge in find_block_edges(block)
        )
        while chunk := set(islice(edges, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), names=["doc_id", "root"])

    with_payload = payload.join(placed, "doc_id").select(
        *_BLOCK_KEY_COLUMNS, "doc_id", *payload.drop("doc_id").columns
    )
    partitioned = with_payload.repartition(*_BLOCK_KEY_COLUMNS).sortWithinPartitions(
        *_BLOCK_KEY_COLUMNS, "doc_id"
    )
    return partitioned.mapInArrow(compare_partition, "doc_id long, root long")
