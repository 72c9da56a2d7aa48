"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Query and data vectors are assigned to the cell of their nearest pivot p. A vector x in that cell scores
within |q| * |x - p| of q . p, so a few distance statistics per cell give every query a lower bound on the
score of its k-th neighbour. Each query group then receives only the vectors far enough from their pivot
to reach that bound, and computes its results independently.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_MAX_BATCH_ROWS = 256
_FEWEST_PIVOTS, _MOST_PIVOTS = 64, 4096
# Batches are sliced so that comparing rows with the pivots and cell statistics yields about this many elements.
_MAX_BATCH_ELEMENTS = 2**22
# Bounds are relaxed by this fraction of the largest vector norm, which far exceeds any rounding error.
_FLOAT_TOLERANCE = 1e-7
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


class _CellStats(NamedTuple):
    """Per-cell statistics: pivot, maximum distance to it, maximum vector norm, and sorted smallest distances."""

    pivots: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    nearest: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Null embeddings and embeddings with a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None = None,
    group_rows: int = 8192,
    shard_rows: int = 65536,
) -> DataFrame:
    """Return each query's top `k` vectors, excluding itself, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`. A task holds at most about `group_rows` queries
    and `shard_rows` vectors, regardless of cell skew; the cell statistics hold `pivots` times `k` values.
    `pivots` defaults to the square root of the vector count, clamped between 64 and 4,096, so that cells
    and bounds get tighter as the data grows. The pivot count never affects the result.

    Ties go to the smaller id, and a query with fewer than `k` candidates gets them all. Rows with a
    null id, vector or component are dropped, and short or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and an empty input gives
    an empty result. Vectors whose norm is large enough that a score could overflow 64 bits raise an error.
    """
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    (query_count, query_dim), (data_count, data_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, data)
    )
    if not query_count or not data_count:
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    dim = max(query_dim, data_dim, 1)
    pivots = pivots or min(max(math.isqrt(data_count), _FEWEST_PIVOTS), _MOST_PIVOTS)
    pivot_vectors = np.unique(
        _to_matrix(_sample_vectors(data, data_count, pivots), dim), axis=0
    ).astype(float)
    assign_cells = partial(_assign_cells, pivots=pivot_vectors)
    assigned_schema = (
        "vec_id long, vector array<long>, cell long, distance double, length double"
    )
    queries, data = (
        materialize_as_parquet(df.mapInArrow(assign_cells, assigned_schema))
        for df in (queries, data)
    )
    # Use k + 1 because the query itself may be among the data vectors.
    cells = _compute_cell_stats(data, pivot_vectors, k + 1)

    # Split even a small join into one tile per core.
    min_splits = math.ceil(math.sqrt(data.sparkSession.sparkContext.defaultParallelism))
    queries = _assign_query_groups(
        queries, pivot_vectors, min(group_rows, math.ceil(query_count / min_splits))
    )
    num_shards = max(min_splits, math.ceil(data_count / shard_rows))
    all_shards = explode(sequence(lit(0), lit(num_shards - 1))).alias("shard")
    data_shard = pmod(F.hash("vec_id"), lit(num_shards)).alias("shard")
    tiles = queries.select(
        "group", all_shards, "vec_id", "vector", lit(True).alias("is_query")
    ).union(
        _replicated(data, queries, cells).select(
            "group", data_shard, "vec_id", "vector", lit(False)
        )
    )
    candidates = tiles.groupBy("group", "shard").applyInArrow(
        lambda tile: _compute_tile_top_k(tile, k, dim),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    vector = F.max(col("vector").cast("array<long>")).alias("vector")
    return materialize_as_parquet(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(vector)
    )


def _sample_vectors(data: DataFrame, data_count: int, sample_size: int) -> pa.ListArray:
    """Sample the vectors with the lowest id hashes. Prefiltering stops each task returning `sample_size` rows."""
    id_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2.0**53
    fraction = 2 * sample_size / data_count
    while len(
        sample := data.filter(id_hash < fraction)
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    ) < min(sample_size, data_count):
        fraction *= 2
    return sample["vector"].combine_chunks()


def _slice_batches(
    batches: Iterable[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_MAX_BATCH_ELEMENTS // elements_per_row, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, len(pivots)):
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        cell = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
        distance = np.linalg.norm(vectors - pivots[cell], axis=1)
        norm = np.linalg.norm(vectors, axis=1)
        yield pa.record_batch(
            [*batch.columns, cell, distance, norm],
            [*batch.column_names, "cell", "distance", "length"],
        )


def _compute_cell_stats(
    data: DataFrame, pivots: np.ndarray, num_nearest: int
) -> _CellStats:
    num_cells = len(pivots)
    cells = _CellStats(
        pivots,
        np.full(num_cells, -np.inf),
        np.zeros(num_cells),
        np.full((num_cells, num_nearest), np.inf),
    )
    for cell, radius, max_norm in (
        data.groupBy("cell").agg(F.max("distance"), F.max("length")).collect()
    ):
        cells.radii[cell], cells.lengths[cell] = radius, max_norm
    rank = (
        row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("place")
    )
    for cell, rank, distance in (
        data.select("cell", rank, "distance")
        .filter(col("place") <= num_nearest)
        .collect()
    ):
        cells.nearest[cell, rank - 1] = distance
    return cells


def _assign_query_groups(
    queries: DataFrame, pivots: np.ndarray, group_rows: int
) -> DataFrame:
    """Add `group` by ordering cells along a greedy nearest-neighbour path and splitting their queries evenly."""
    counts = dict(queries.groupBy("cell").count().collect())
    ordered_cells = []
    offset = 0
    cell = min(counts)
    squared_norms = (pivots**2).sum(axis=1)
    while counts:
        unvisited = np.sort(np.fromiter(counts, np.int64))
        cell = int(
            unvisited[(squared_norms - 2 * (pivots @ pivots[cell]))[unvisited].argmin()]
        )
        ordered_cells.append({"cell": cell, "before": offset, "count": counts[cell]})
        offset += counts.pop(cell)
    cell_offsets = broadcast(
        queries.sparkSession.createDataFrame(pa.Table.from_pylist(ordered_cells))
    )
    group = floor((col("before") + pmod(xxhash64("vec_id"), "count")) / group_rows)
    return queries.join(cell_offsets, "cell").select(
        group.alias("group"), "vec_id", "vector"
    )


def _replicated(data: DataFrame, queries: DataFrame, cells: _CellStats) -> DataFrame:
    """Replicate each vector to every query group for which it is a candidate neighbour."""
    # Colocate each group's queries first so that their bounds are partially aggregated before the shuffle.
    grouped_queries = queries.repartition("group").sortWithinPartitions("group")
    partial_bounds = grouped_queries.mapInArrow(
        partial(_compute_distance_bounds, cells=cells),
        "group long, cell long, least double",
    )
    bounds = prepare_lookup_side(
        partial_bounds.groupBy("group", "cell").agg(F.min("least").alias("least"))
    )
    return data.join(bounds, "cell").filter(col("distance") >= col("least"))


def _compute_distance_bounds(
    batches: Iterable[pa.RecordBatch], cells: _CellStats
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum pivot distance a candidate needs per group and cell, pruning cells that can't qualify."""
    num_nearest = cells.nearest.shape[1]
    tolerance = _FLOAT_TOLERANCE * (cells.lengths.max() + 1)
    for batch in _slice_batches(batches, cells.nearest.size):
        vectors = _to_matrix(batch["vector"], cells.pivots.shape[1]).astype(float)
        projections = (
            vectors
            @ cells.pivots.T
            / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        )
        lower_bounds = (projections[:, :, None] - cells.nearest).reshape(len(batch), -1)
        threshold = (
            np.partition(lower_bounds, -num_nearest, axis=1)[:, [-num_nearest]]
            - tolerance
        )
        query_bounds = np.where(
            (threshold <= cells.lengths) & (threshold - projections <= cells.radii),
            threshold - projections,
            np.inf,
        )
        groups, group_indices = np.unique(
            batch["group"].to_numpy(), return_inverse=True
        )
        group_bounds = np.full((len(groups), len(cells.pivots)), np.inf)
        np.minimum.at(group_bounds, group_indices, query_bounds)
        group, cell = np.nonzero(group_bounds < np.inf)
        yield pa.record_batch(
            {"group": groups[group], "cell": cell, "least": group_bounds[group, cell]}
        )


def _compute_tile_top_k(tile: pa.Table, k: int, dim: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks(), dim)
    max_squared_norm = np.square(vectors, dtype=float).sum(axis=1).max()
    if max_squared_norm >= 2**62:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    # Matrix multiplication is much faster on doubles than on integers, and exact while all sums stay below 2**53.
    vectors = vectors.astype(float) if max_squared_norm < 2**52 else vectors
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    query_indices = np.flatnonzero(is_query) if len(data) else []
    num_nearest = min(k + 1, len(data))
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_indices), _MAX_BATCH_ROWS):
        batch_indices = query_indices[start : start + _MAX_BATCH_ROWS]
        for query_id, scores in zip(
            ids[batch_indices], vectors[batch_indices] @ data.T
        ):
            candidates = np.flatnonzero(
                scores >= np.partition(scores, -num_nearest)[-num_nearest]
            )
            candidates = candidates[data_ids[candidates] != query_id]
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_id),
                        data_ids[top_k],
                        scores[top_k].astype(np.int64),
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
