"""Exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

A unit is a word or a pool of rare words. Units are stored in blocks along with all their bigram counts. In
each iteration, tasks reassign a subset of their units to the class with the largest likelihood gain, based
on the previous iteration's class bigram counts. The counts are then recomputed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.pair_counts import (
    BUNDLE_SCHEMA,
    FirstElementBucketing,
    PairBucketing,
    PairCounts,
    bundle_pair_counts,
    encode_pair_keys,
    map_buckets,
    compress_runs,
    decode_pair_keys,
    decompress_run,
)
from tillbook.sources.workspace import materialize_as_parquet

# Unit id and class id of the text boundary marker. No other unit is assigned to this class.
BOUNDARY = 0

_UNITS_PER_BLOCK = 1024


def fit_exchange_clustering(
    bigrams: DataFrame,
    num_buckets: int,
    num_units: int,
    num_classes: int,
    num_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units and return their class assignments and the class transition counts.

    `bigrams` must be bundled with `PairBucketing(num_buckets)`. Each sweep updates a random half of the
    units and then the other half, since moves based on the same counts can cancel out. The assignment
    with the highest likelihood seen is returned, and is independent of input partitioning. Every task
    receives all class assignments, at one byte per unit for up to 256 classes.
    """
    adjacency_blocks = _build_adjacency_blocks(bigrams, num_buckets)
    class_ids = np.arange(1, num_classes, dtype=np.min_scalar_type(num_classes - 1))
    class_of = np.insert(np.resize(class_ids, num_units - 1), 0, BOUNDARY)
    transitions = _count_transitions(adjacency_blocks, class_of, num_classes)
    best = class_of, transitions
    rng = np.random.default_rng(0)
    split_masks = (rng.random(num_units) < 0.5 for _ in range(num_sweeps))
    for movable in (
        mask for split_mask in split_masks for mask in (split_mask, ~split_mask)
    ):
        reassign = partial(
            _reassign_units,
            class_of=class_of,
            transitions=transitions,
            movable_bits=np.packbits(movable),
        )
        moves = adjacency_blocks.mapInArrow(
            reassign, "unit int, new_class short"
        ).toArrow()
        class_of = class_of.copy()
        class_of[moves["unit"].to_numpy()] = moves["new_class"].to_numpy()
        transitions = _count_transitions(adjacency_blocks, class_of, num_classes)
        if log_likelihood(transitions) > log_likelihood(best[1]):
            best = class_of, transitions
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


def find_best_class(
    transitions: np.ndarray,
    current_class: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the class with the largest likelihood gain for a unit.

    `out_counts` and `in_counts` count the other units that follow and precede it, by class. `self_counts`
    is how often it follows itself. To evaluate several units, pass one row each; every unit is evaluated
    with the other assignments held fixed.
    """
    shape = np.shape(current_class)
    (current_class, self_counts), (out_counts, in_counts) = np.atleast_1d(
        current_class, self_counts
    ), np.atleast_2d(out_counts, in_counts)
    current_cells = (np.arange(len(current_class)), current_class)
    unit_totals = out_counts.sum(axis=1) + self_counts
    transitions = transitions.astype(float)
    diagonal, class_totals = (
        np.tile(row, (len(current_class), 1))
        for row in (transitions.diagonal(), transitions.sum(axis=1))
    )
    diagonal[current_cells] -= (
        out_counts[current_cells] + in_counts[current_cells] + self_counts
    )
    class_totals[current_cells] -= unit_totals
    gain = (
        _row_gain(
            transitions, current_class, out_counts, in_counts, diagonal[current_cells]
        )
        + _row_gain(
            transitions.T, current_class, in_counts, out_counts, diagonal[current_cells]
        )
        + (
            _n_log_n_delta(diagonal + out_counts, in_counts + self_counts[:, None])
            - _n_log_n_delta(diagonal, in_counts)
        )
        - 2 * _n_log_n_delta(class_totals, unit_totals[:, None])
    )
    gain[:, BOUNDARY] = -np.inf
    return gain.argmax(axis=1).reshape(shape)[()]


def _row_gain(
    transitions: np.ndarray,
    current_class: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Compute each unit's gain per class row, after removing the unit from its current class's row and column."""
    current_cells = (np.arange(len(current_class)), current_class)
    num_classes = len(transitions)
    other_counts = out_counts.copy()
    other_counts[current_cells] = 0
    # Outside that row and column, gain depends only on (class, count), so deduplicate these pairs across units.
    unit, next_class = np.nonzero(other_counts)
    unique_keys, inverse = np.unique(
        other_counts[unit, next_class].astype(np.int64) * num_classes + next_class,
        return_inverse=True,
    )
    key_gains = _n_log_n_delta(
        transitions[:, unique_keys % num_classes], unique_keys // num_classes
    )
    starts = np.flatnonzero(np.diff(unit, prepend=-1))
    gain = np.zeros(out_counts.shape)
    gain[unit[starts]] = np.transpose(
        [np.add.reduceat(row[inverse], starts) for row in key_gains]
    )
    gain[current_cells] = _n_log_n_delta(
        transitions[current_class] - other_counts, other_counts
    ).sum(axis=1)
    column = transitions.T[current_class] - in_counts
    column[current_cells] = diagonal
    return gain + _n_log_n_delta(column, out_counts[current_cells][:, None])


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _build_adjacency_blocks(bigrams: DataFrame, num_buckets: int) -> DataFrame:
    """Build one row per block of units. Neighbours are encoded as 2 * unit id, plus 1 for predecessors.

    Bigram counts are pre-aggregated, so even the most frequent word has at most two entries per unit.
    """

    def emit_both_directions(totals: Iterable[PairCounts]) -> Iterator[PairCounts]:
        for keys, counts in totals:
            first, second = decode_pair_keys(keys)
            yield encode_pair_keys(first, 2 * second), counts
            yield encode_pair_keys(second, 2 * first + 1), counts

    def bucket_by_unit(totals: Iterable[PairCounts]) -> Iterator[pa.RecordBatch]:
        return bundle_pair_counts(
            emit_both_directions(totals), FirstElementBucketing(num_buckets)
        )

    edges = map_buckets(
        bigrams, PairBucketing(num_buckets), bucket_by_unit, BUNDLE_SCHEMA
    )
    return materialize_as_parquet(
        map_buckets(
            edges, FirstElementBucketing(num_buckets), _compress_blocks, "around binary"
        )
    )


def _compress_blocks(totals: Iterable[PairCounts]) -> Iterator[pa.RecordBatch]:
    """Compress each block separately, so a task holds only one decompressed block at a time."""
    for keys, counts in totals:
        block_starts = np.flatnonzero(np.diff(decode_pair_keys(keys)[0], prepend=-1))[
            ::_UNITS_PER_BLOCK
        ]
        yield pa.record_batch({"around": compress_runs(keys, counts, block_starts)})


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's unit ids, their degrees, and flat arrays of their neighbours and bigram counts."""
    for batch in batches:
        for block in batch["around"]:
            keys, counts = decompress_run(block.as_py())
            unit, neighbours = decode_pair_keys(keys)
            starts = np.flatnonzero(np.diff(unit, prepend=-1) > 0)
            yield unit[starts].astype(np.int32), np.diff(
                starts, append=len(unit)
            ), neighbours, counts


def _count_neighbours_by_class(
    row_indices: np.ndarray,
    num_rows: int,
    neighbours: np.ndarray,
    counts: np.ndarray,
    class_of: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Return each row's successor and predecessor counts by class."""
    cells = ((neighbours & 1) * num_rows + row_indices) * num_classes + class_of[
        neighbours >> 1
    ]
    return np.bincount(cells, counts, 2 * num_rows * num_classes).reshape(
        2, num_rows, num_classes
    )


def _count_transitions(
    adjacency_blocks: DataFrame, class_of: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((num_classes, num_classes))
        for units, degrees, neighbours, counts in _decompress_blocks(batches):
            partial_counts += _count_neighbours_by_class(
                class_of[units].repeat(degrees),
                num_classes,
                neighbours,
                counts,
                class_of,
                num_classes,
            )[0]
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0].astype(np.int64),
            }
        )

    cells = adjacency_blocks.mapInArrow(
        count_partition, "cell long, count long"
    ).toArrow()
    return np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), num_classes**2
    ).reshape(num_classes, num_classes)


def _reassign_units(
    batches: Iterable[pa.RecordBatch],
    class_of: np.ndarray,
    transitions: np.ndarray,
    movable_bits: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    movable = np.unpackbits(movable_bits).view(bool)
    movable[BOUNDARY] = False
    for units, degrees, neighbours, counts in _decompress_blocks(batches):
        row_indices = np.arange(len(units)).repeat(degrees)
        is_selected = movable[units]
        is_self = neighbours >> 1 == units.repeat(degrees)
        self_counts = (
            np.bincount(row_indices[is_self], counts[is_self], len(units))[is_selected]
            / 2
        )
        out_counts, in_counts = _count_neighbours_by_class(
            row_indices,
            len(units),
            neighbours,
            counts * ~is_self,
            class_of,
            len(transitions),
        )[:, is_selected]
        current_class = class_of[units[is_selected]]
        best_class = find_best_class(
            transitions, current_class, out_counts, in_counts, self_counts
        ).astype(np.int16)
        yield pa.record_batch(
            {"unit": units[is_selected], "new_class": best_class}
        ).filter(best_class != current_class)
