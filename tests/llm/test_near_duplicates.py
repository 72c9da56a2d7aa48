"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np

from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    make_corpus,
    make_doc,
    disable_auto_broadcast,
    make_edge_case_corpus,
    generate_text,
)
from tillbook.llm import linking
from tillbook.llm.components import find_connected_components
from tillbook.llm.linking import find_components_within_groups
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tillbook.llm.queries import near_duplicate_groups
from tillbook.plans.expected import load_expected_sql


def brute_force_components(texts, shingle_size):
    shingles = []
    for text in texts:
        words = text.encode().lower().split()
        shingles.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j]):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample_tables):
    expected = run_sql(
        load_expected_sql(near_duplicate_groups), sample_tables, ["documents"]
    )
    assert_tables_equal(near_duplicate_groups(spark, sample_tables), expected)


def test_groups_exceeding_block_size_match_brute_force(spark, setting):
    disable_auto_broadcast(setting)
    rng = Random(5)
    chain_words = generate_text(2, 400).split()
    variants = [
        apply_random_edits(generate_text(1, 200), rng, rng.randrange(7))
        for _ in range(120)
    ]
    edited_variants = [apply_random_edits(text, rng, 1) for text in variants[:30]]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    at_threshold = [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
        generate_text(5, 9),
        generate_text(5, 8),
    ]
    boilerplate = [
        f"{generate_text(6, 80)} {generate_text(100 + i, i)}" for i in range(5, 45)
    ]
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *at_threshold,
        *boilerplate,
        "Two Words",
        "two\twords",
        "TWO",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicate_clusters(make_corpus(spark, texts), block_rows=16)
    ) == brute_force_components(texts, 5)


def test_separates_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    rng = Random(7)
    pages = [
        f"{generate_text(1, 84)} {generate_text(100 + i, 12 + i % 50)}"
        for i in range(600)
    ]
    edited_pages = [apply_random_edits(page, rng, 1) for page in pages[:30]]
    large_clusters = [
        f"{generate_text(1, 84)} {generate_text(2 + i % 2, 40)} {i}" for i in range(100)
    ]
    # The first two share 96 of 120 shingles, exactly the threshold; the third has one extra unique shingle.
    at_threshold = [
        f"{generate_text(1, 100)} {generate_text(seed, num_unique)}"
        for seed, num_unique in ((4, 12), (5, 12), (6, 13))
    ]
    texts = [*pages, *edited_pages, *large_clusters, *at_threshold]
    rng.shuffle(texts)
    original_compare = linking._compared
    fetch_counts = Counter()

    def compare_spy(assignments, payload, connect):
        fetch_counts[payload.columns[-1]] += assignments.count()
        return original_compare(assignments, payload, connect)

    monkeypatch.setattr(linking, "_compared", compare_spy)
    assert collect_sorted_rows(
        find_near_duplicate_clusters(make_corpus(spark, texts), block_rows=16)
    ) == brute_force_components(texts, 5)
    assert 0 < fetch_counts["text"] < 2 * len(texts)
    assert 0 < fetch_counts["sketch"] < 10 * len(texts)


def test_large_cluster_is_compared_once_in_bounded_blocks(spark):
    members = spark.range(3000).selectExpr("0L as group", "id as doc_id", "0 as weight")
    rows_compared = spark.sparkContext.accumulator(0)

    def connect_all(payload):
        assert len(payload) < 200
        rows_compared.add(len(payload))
        return np.zeros(len(payload), int)

    components = find_components_within_groups(
        members, members.selectExpr("doc_id", "0 as payload"), connect_all, 100
    )
    assert collect_sorted_rows(components) == [(doc_id, 0) for doc_id in range(1, 3000)]
    assert rows_compared.value < 3200


def test_long_path_in_random_order_forms_single_component(spark):
    path = Random(1).sample(range(300), 300)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        "doc_id long, root long",
    )
    assert collect_sorted_rows(find_connected_components(edges)) == [
        (doc_id, 0) for doc_id in range(1, 300)
    ]


def test_handles_edge_cases(spark):
    docs = make_edge_case_corpus(spark)
    docs = docs.unionByName(
        make_corpus(spark, [make_doc(None, generate_text(7))]), allowMissingColumns=True
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_docs, "doc_id")
    ] == [None, None, 1, 2, 3, 4, 5, 6, 7, 10]


def test_handles_empty_input(spark):
    assert find_near_duplicate_clusters(make_corpus(spark, [])).isEmpty()
