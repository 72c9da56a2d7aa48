"""Tests that pair-count bundles are lossless and compact."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm.pair_counts import (
    FirstElementBucketing,
    PairBucketing,
    bundle_pair_counts,
    encode_pair_keys,
    decompress_run,
)


def make_bundles(keys, counts, bucketing):
    return pa.Table.from_batches(
        bundle_pair_counts([(keys, counts)], bucketing)
    ).to_pylist()


@pytest.mark.parametrize("buckets", [1, 7, 256, 6800])
@pytest.mark.parametrize("kind", [PairBucketing, FirstElementBucketing])
def test_bundles_round_trip_small_and_large_values(kind, buckets):
    rng = np.random.default_rng(1)
    bucketing = kind(buckets)
    values = np.array(
        [
            0,
            1,
            255,
            256,
            65_535,
            65_536,
            2**24,
            2**31 - 1,
            *rng.integers(2**31, size=20),
        ]
    )
    keys = encode_pair_keys(
        rng.choice(values, 3000), rng.choice([*values, 2**32 - 1], 3000)
    )
    counts = 2 ** rng.integers(45, size=3000)
    expected = Counter()
    actual = []
    for key, count in zip(keys.tolist(), counts.tolist()):
        expected[key] += count
    for bundle in make_bundles(keys, counts, bucketing):
        bundle_keys, bundle_counts = decompress_run(bundle["pairs"])
        bundle_keys = bucketing.restored(bundle["bucket"], bundle_keys).tolist()
        assert bundle_keys == sorted(bundle_keys)
        actual += zip(bundle_keys, bundle_counts.tolist())
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("buckets", [256, 3000])
@pytest.mark.parametrize("kind", [PairBucketing, FirstElementBucketing])
def test_pairs_of_20_bit_values_compress_to_under_four_bytes_each(kind, buckets):
    keys = encode_pair_keys(
        *np.random.default_rng(2).integers(2**20, size=(2, 1_000_000))
    )
    bundles = make_bundles(keys, np.ones_like(keys), kind(buckets))
    assert sum(len(bundle["pairs"]) for bundle in bundles) < 4 * len(keys)


def test_hot_key_pairs_are_distributed_evenly_across_buckets():
    hot_ids = np.full(2560, 7)
    distinct_ids = np.arange(2560)
    for keys in (
        encode_pair_keys(hot_ids, distinct_ids),
        encode_pair_keys(distinct_ids, hot_ids),
    ):
        assert np.bincount(PairBucketing(256).split(keys)[0]).tolist() == [10] * 256
