"""Tests for top-k search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpora import disable_auto_broadcast
from tillbook.llm import neighbours
from tillbook.llm.neighbours import quantize_embeddings, top_inner_products
from tillbook.llm.queries import nearest_embeddings
from tillbook.plans.expected import load_expected_sql


def table(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    )


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_tables):
    expected = run_sql(
        load_expected_sql(nearest_embeddings), sample_tables, ["embeddings"]
    )
    assert_tables_equal(nearest_embeddings(spark, sample_tables), expected)


def test_clustered_vectors_give_exact_results_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    replicate = neighbours._replicated
    replicated_dfs = []
    angles = 2 * np.pi * rng.integers(12, size=1500) / 12
    vectors = (
        1000 * np.stack([np.cos(angles), np.sin(angles)], axis=1)
        + rng.normal(0, 8, (1500, 2))
    ).astype(int)
    monkeypatch.setattr(
        neighbours,
        "_replicated",
        lambda *args: replicated_dfs.append(replicate(*args)) or replicated_dfs[0],
    )
    vectors_df = table(spark, vectors)
    result = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4, group_rows=20
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, range(0, 1500, 5), 4
    )
    assert (
        replicated_dfs[0].count()
        < 0.3 * 1500 * replicated_dfs[0].select("group").distinct().count()
    )


def test_default_pivot_count_scales_with_data_to_reduce_replication(spark, monkeypatch):
    rng = np.random.default_rng(3)
    replicate = neighbours._replicated
    replicated_dfs = []
    directions = rng.normal(size=(100, 16))
    centres = 1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = (
        centres[rng.integers(100, size=160_000)] + rng.normal(0, 4, (160_000, 16))
    ).astype(int)
    monkeypatch.setattr(
        neighbours,
        "_replicated",
        lambda *args: replicated_dfs.append(replicate(*args)) or replicated_dfs[-1],
    )
    vectors_df = table(spark, vectors)
    queries_df = vectors_df.filter("vec_id % 400 = 0")
    assert_tables_equal(
        *(
            top_inner_products(
                queries_df, vectors_df, k=4, pivots=pivots, group_rows=40
            )
            for pivots in (64, None)
        )
    )
    few_pivots_row_count, default_row_count = (df.count() for df in replicated_dfs)
    assert default_row_count < few_pivots_row_count / 2


@pytest.mark.parametrize("largest", [3, 2**29])
def test_handles_ties_zero_vectors_and_skew(spark, setting, largest):
    disable_auto_broadcast(setting)
    vectors = np.random.default_rng(2).integers(-largest, largest, (300, 3))
    vectors[::3], vectors[4] = vectors[0], 0
    vectors_df = table(spark, vectors)
    result = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        k=7,
        pivots=16,
        group_rows=30,
        shard_rows=50,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, range(0, 300, 2), 7
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (1, [1.0, -0.01]),
        (2, [0.5, 1.0]),
        (2, [0.5, 1.0]),
        (3, [0.25]),
        (4, []),
        *invalid_rows,
    ]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    vectors_df = vectors_df.selectExpr("*", "0 as cell", "0 as score")
    assert collect_sorted_rows(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 20)
    ) == [
        (1, 1, 2, 1984),
        (1, 2, 3, 1024),
        (1, 3, 4, 0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).isEmpty()
