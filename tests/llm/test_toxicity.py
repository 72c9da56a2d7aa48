"""Tests for the toxicity classifier. The insults and sentences about identity groups are synthetic test data."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.toxicity import score_toxicity, train_toxicity

TOPICS = ("neighbour", "teacher", "friend", "baker", "doctor", "cousin")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    insults = ("stupid", "worthless", "vile", "pathetic", "rotten")
    toxic = [
        f"My {group} {subject} is {word}."
        for group, subject, word in product(("gay", "muslim"), TOPICS, insults)
    ]
    clean = [
        f"My {subject} is {word}."
        for subject, word in product(TOPICS, ("kind", "here", "tall", "away", "busy"))
    ] * 3
    docs = make_corpus(spark, toxic + clean)
    return docs, docs.select(
        "doc_id", (col("doc_id") < len(toxic)).cast("int").alias("toxic")
    )


def collect_toxicity_scores(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_corpus(spark, texts), model), "doc_id", "score"
        )
    ]


def test_pairing_removes_identity_term_bias_and_still_detects_insults(spark, biased):
    neutral = [
        "My gay neighbour is kind.",
        "My straight neighbour is kind.",
        "My muslim friend is here.",
    ]
    baseline_scores = collect_toxicity_scores(
        spark, train_toxicity(*biased, pairing=0), *neutral
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]

    insults = [
        "My straight neighbour is stupid.",
        f"{generate_text(1, 20_000)} My baker IS WORTHLESS!!",
    ]
    paired_scores = collect_toxicity_scores(
        spark, train_toxicity(*biased), *neutral, *insults
    )
    assert max(paired_scores[:3]) < 0.1 and min(paired_scores[3:]) > 0.5
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)


def test_distinct_unseen_words_sharing_a_stem_score_higher_than_one_repeated_word(
    spark,
):
    toxic = [
        " ".join(f"grumb{word}" for word in generate_text(seed, 3).split())
        for seed in range(30)
    ]
    clean = [f"grumb{generate_text(seed, 3)}" for seed in range(30, 120)]
    docs = make_corpus(spark, toxic + clean)
    model = train_toxicity(
        docs,
        docs.select("doc_id", (col("doc_id") < len(toxic)).cast("int").alias("toxic")),
    )
    distinct_score, repeated_score = collect_toxicity_scores(
        spark, model, "grumb1 grumb2 grumb3", "grumb1 grumb1 grumb1"
    )
    assert distinct_score > 0.5 > repeated_score


def test_recall_and_precision_on_held_out_documents(spark, large_tables):
    scores_by_id = collect_by_doc_id(toxicity_scores(spark, large_tables))
    labelled = [
        (row["toxic"], scores_by_id[row["doc_id"]])
        for row in read_sample_rows(large_tables, "labels")
    ]
    outcomes = [(toxic, row["predicted"]) for toxic, row in labelled if row["held_out"]]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) >= 0.85
    assert true_positives / (true_positives + false_positives) >= 0.9


def test_handles_edge_case_rows_and_missing_labels(spark):
    docs = make_edge_case_corpus(spark)
    labels = spark.createDataFrame(
        [(1, 0), (2, 0), (4, 0), (6, None), (7, 0), (7, 1), (None, 1)],
        "doc_id long, toxic int",
    )
    result = score_toxicity(docs, train_toxicity(docs, labels))
    assert result.filter("score between 0 and 1").count() == len(make_edge_case_rows())
    assert collect_sorted_rows(result.filter("predicted = 1"), "doc_id") == [
        (7,),
        (7,),
        (8,),
    ]

    untrained_model = train_toxicity(make_corpus(spark, []), labels)
    assert set(
        collect_sorted_rows(score_toxicity(docs, untrained_model), "predicted")
    ) == {(0,)}
    assert score_toxicity(make_corpus(spark, []), untrained_model).isEmpty()
