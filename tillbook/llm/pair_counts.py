"""Exact counts of integer pairs, shuffled as compressed bundles because one row per pair uses far more disk.

A pair key stores the first element in its upper 32 bits and the second in its lower 32 bits. A bundle omits the
part of each key implied by its bucket, which offsets the cost of smaller bundles as the bucket count grows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BUNDLE_SCHEMA = "bucket long, pairs binary"

_PAIRS_PER_BATCH = 1_000_000
_MIN_BUCKETS = 256
_NUM_COLUMNS = 3

# Parallel arrays of pair keys and their counts.
PairCounts = tuple[np.ndarray, np.ndarray]


def encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair as a 64-bit key."""
    return first.astype(np.int64) << 32 | second


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode pair keys into arrays of first and second elements."""
    return keys >> 32, keys & 0xFFFFFFFF


def bucket_count(num_pairs: int) -> int:
    """Return a bucket count for `num_pairs` pairs such that a whole bucket fits in a task's memory."""
    return max(_MIN_BUCKETS, num_pairs // _PAIRS_PER_BATCH)


class PairBucketing(NamedTuple):
    """Bucketing by both elements, which avoids skew by spreading a frequent element's pairs over all buckets."""

    buckets: int

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into its bucket and a smaller key that preserves sort order within that bucket."""
        first, second = decode_pair_keys(keys)
        return (first + second) % self.buckets, encode_pair_keys(
            first, second // self.buckets
        )

    def restored(self, bucket: int, keys: np.ndarray) -> np.ndarray:
        """Reconstruct a bucket's original keys, reversing `split`."""
        first, quotient = decode_pair_keys(keys)
        return encode_pair_keys(
            first, quotient * self.buckets + (bucket - first) % self.buckets
        )


class FirstElementBucketing(NamedTuple):
    """Bucketing that puts all pairs with the same first element in the same bucket."""

    buckets: int

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into its bucket and a smaller key that preserves sort order within that bucket."""
        first, second = decode_pair_keys(keys)
        return first % self.buckets, encode_pair_keys(first // self.buckets, second)

    def restored(self, bucket: int, keys: np.ndarray) -> np.ndarray:
        """Reconstruct a bucket's original keys, reversing `split`."""
        quotient, second = decode_pair_keys(keys)
        return encode_pair_keys(quotient * self.buckets + bucket, second)


def bundle_pair_counts(
    partial_counts: Iterable[PairCounts],
    bucketing: PairBucketing | FirstElementBucketing,
) -> Iterator[pa.RecordBatch]:
    """Aggregate, bucket and compress a task's pair counts into rows matching `BUNDLE_SCHEMA`."""
    for count_batch in _batch_pair_counts(partial_counts):
        keys, counts = _sum_counts_by_key(count_batch)
        if len(keys):
            bucket_ids, keys = bucketing.split(keys)
            order = np.argsort(bucket_ids, kind="stable")
            unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "pairs": compress_runs(keys[order], counts[order], starts),
                }
            )


def map_buckets(
    bundles: DataFrame,
    bucketing: PairBucketing | FirstElementBucketing,
    func: Callable[[Iterator[PairCounts]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` per partition to an iterator of buckets, each as sorted distinct keys and their total counts."""

    def aggregate_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[PairCounts]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["pairs"])
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            totals: list[PairCounts] = []
            for count_batch in _batch_pair_counts(
                decompress_run(compressed.as_py()) for _, compressed in bucket_rows
            ):
                totals = [_sum_counts_by_key(totals + count_batch)]
            keys, counts = totals.pop()
            yield bucketing.restored(bucket, keys), counts

    sorted_bundles = bundles.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_bundles.mapInArrow(
        lambda batches: func(aggregate_buckets(batches)), schema
    )


def compress_runs(
    keys: np.ndarray, counts: np.ndarray, starts: np.ndarray
) -> list[bytes]:
    """Compress each run of sorted keys with its counts. Runs are contiguous and begin at the offsets in `starts`."""
    first, second = decode_pair_keys(keys)
    first_deltas = np.diff(first, prepend=0)
    second_deltas = np.where(first_deltas == 0, np.diff(second, prepend=0), second)
    first_deltas[starts], second_deltas[starts] = first[starts], second[starts]
    columns = [
        np.ascontiguousarray(column, "<i8")
        for column in (first_deltas, second_deltas, counts)
    ]
    run_maxima = zip(
        *(np.maximum.reduceat(column, starts).tolist() for column in columns)
    )
    byte_planes = [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    compressor, runs = zstandard.ZstdCompressor(1), []
    for (start, end), max_values in zip(pairwise([*starts, len(keys)]), run_maxima):
        widths = bytes(
            max(1, (max_value.bit_length() + 7) // 8) for max_value in max_values
        )
        frame = compressor.compressobj(sum(widths) * int(end - start))
        chunks = [widths]
        # Byte shuffle: group bytes of equal significance into a block that gets its own entropy coding.
        for column, width in zip(byte_planes, widths):
            for plane in column[:width, start:end]:
                chunks += frame.compress(plane.tobytes()), frame.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        runs.append(b"".join([*chunks, frame.flush()]))
    return runs


def decompress_run(run: bytes) -> PairCounts:
    """Decompress one run produced by `compress_runs` into its keys and counts."""
    widths = run[:_NUM_COLUMNS]
    byte_planes = np.frombuffer(
        zstandard.decompress(run[_NUM_COLUMNS:]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((_NUM_COLUMNS, byte_planes.shape[1], 8), np.uint8)
    plane_indices = (
        (column, byte_index)
        for column, width in enumerate(widths)
        for byte_index in range(width)
    )
    for (column, byte_index), plane in zip(plane_indices, byte_planes):
        columns[column, :, byte_index] = plane
    first_deltas, second_deltas, counts = columns.view("<i8")[:, :, 0]
    prefix_sums = np.cumsum(second_deltas)
    second = prefix_sums - np.maximum.accumulate(
        (prefix_sums - second_deltas) * (first_deltas > 0)
    )
    return encode_pair_keys(np.cumsum(first_deltas), second), counts


def _batch_pair_counts(
    partial_counts: Iterable[PairCounts],
) -> Iterator[list[PairCounts]]:
    batch, num_pairs = [], 0
    for keys, counts in partial_counts:
        batch.append((keys, counts))
        num_pairs += len(keys)
        if num_pairs >= _PAIRS_PER_BATCH:
            yield batch
            batch, num_pairs = [], 0
    if batch:
        yield batch


def _sum_counts_by_key(partial_counts: list[PairCounts]) -> PairCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
