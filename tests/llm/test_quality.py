"""Tests for quality metrics against a pure Python reference, and for host filtering on synthetic sites."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    WORD,
    collect_by_doc_id,
    make_corpus,
    make_doc,
    disable_auto_broadcast,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillbook.llm.quality import (
    assess_quality,
    fit_beta_prior,
    extract_host,
    filter_by_quality,
)
from tillbook.llm.queries import host_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def assert_metrics_match(result, rows):
    expected = Counter(
        (row["doc_id"], *compute_expected_metrics(row["text"])) for row in rows
    )
    assert Counter(collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS)) == expected


def test_sample_metrics_match_reference_and_low_quality_documents_are_rejected(
    spark, sample_tables
):
    result = host_quality(spark, sample_tables)
    assert_metrics_match(result, read_sample_rows(sample_tables))
    results_by_id = collect_by_doc_id(result)
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in read_sample_rows(sample_tables, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_metrics_match_reference_for_overlapping_ngrams_and_duplicate_lines(spark):
    rng, fragments = Random(1), ["a ", "a ", "a ", "b ", "\n", "a\r\n", "#\x0b", " \n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)] + [
        "a " * 8,
        "a " * 9,
    ]
    rows = [make_doc(*id_and_text) for id_and_text in enumerate(texts)]
    assert_metrics_match(assess_quality(make_corpus(spark, rows)), rows)


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark, setting):
    disable_auto_broadcast(setting)
    counts_by_host = {
        "farm": (180, 20),
        "blog": (2, 1),
        None: (30, 1),
        **{f"site{n}": (n % 4, 30) for n in range(60)},
    }
    texts = [
        (host, text)
        for host, (n_failed, n_passed) in counts_by_host.items()
        for text in ["buy"] * n_failed + [generate_text(1)] * n_passed
    ]
    result = assess_quality(
        make_corpus(
            spark,
            (make_doc(doc_id, text, host) for doc_id, (host, text) in enumerate(texts)),
        )
    )
    results_by_host = {
        host: values
        for host, *values in collect_sorted_rows(
            result.filter("not base_failed"), "host", "kept", "host_failure_rate"
        )
    }
    assert results_by_host["farm"] == [False, pytest.approx(0.9, abs=0.02)]
    assert results_by_host["blog"][0] and 0.1 < results_by_host["blog"][1] < 0.5
    assert results_by_host[None] == [True, None]


def test_recovers_beta_prior_from_hosts_of_unequal_size(spark):
    rng = Random(2)
    sizes = [rng.randint(1, 80) for _ in range(4000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.15)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80",
        "http://m.io",
        "no address",
        None,
    ]
    hosts_df = make_corpus(spark, urls).select("doc_id", extract_host(col("text")))
    assert [host for _, host in collect_sorted_rows(hosts_df)] == [
        "example.org",
        "example.org",
        "m.io",
        None,
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    assert_metrics_match(assess_quality(docs), make_edge_case_rows())
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 4, 6, 7, 7, 8)
    ]
    assert filter_by_quality(make_corpus(spark, [])).isEmpty()
