"""Tests for the class-based language model, checked against directly computed counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    disable_auto_broadcast,
    make_edge_case_corpus,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.test_document_jobs import get_shuffle_write_bytes
from tillbook.llm.batches import hash_words
from tillbook.llm.class_model import score_texts, train_class_model
from tillbook.llm.queries import class_model_scores
from tillbook.llm.word_classes import find_best_class, log_likelihood

PARTS_OF_SPEECH = [
    ["the", "a", "every"],
    ["red", "old", "shy", "wet"],
    ["cat", "dog", "fox", "hen"],
    ["ran", "sat", "ate"],
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def assert_base_scores(scores_by_id, rows, training_rows):
    counts = Counter(token for row in training_rows for token in tokenize(row["text"]))
    total = counts.total()
    for row in rows:
        freqs, actual = [
            counts[token] for token in tokenize(row["text"])
        ], scores_by_id[row["doc_id"]]
        assert (actual["n_tokens"], actual["n_known"], actual["train_tokens"]) == (
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert actual["base_score"] == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs)
        )
        assert -math.inf < actual["score"] < 0


@pytest.fixture(scope="module")
def sentences():
    rng = Random(1)
    return [" ".join(map(rng.choice, PARTS_OF_SPEECH)) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return train_class_model(make_corpus(spark, sentences), classes=5, pools=1)


def class_of(model, word):
    return (
        model.class_of[2 + np.searchsorted(model.units.frequent, hash_words([word])[0])]
        if word
        else 0
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = [
        {class_of(model, word.encode()) for word in words} for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, classes)) == [(1,), (2,), (3,), (4,)]


def test_find_best_class_maximizes_log_likelihood():
    def count_transitions(unit_classes):
        membership = np.eye(4)[unit_classes]
        return membership.T @ bigrams @ membership

    rng = np.random.default_rng(3)
    for _ in range(50):
        tokens, assignments = rng.integers(8, size=60), np.array(
            [0, *rng.integers(1, 4, 7)]
        )
        bigrams = np.zeros((8, 8))
        np.add.at(bigrams, (tokens, np.roll(tokens, 1)), 1)
        outgoing, incoming = (
            np.bincount(assignments[:7], counts[:7], 4)
            for counts in (bigrams[7], bigrams[:, 7])
        )
        best_class = find_best_class(
            count_transitions(assignments),
            assignments[7],
            outgoing,
            incoming,
            bigrams[7, 7],
        )
        likelihoods = {
            class_id: log_likelihood(count_transitions([*assignments[:7], class_id]))
            for class_id in (1, 2, 3)
        }
        assert likelihoods[best_class] == pytest.approx(max(likelihoods.values()))


def test_batched_find_best_class_matches_per_unit_calls():
    rng = np.random.default_rng(4)
    bigrams = rng.poisson(0.2, (60, 60))
    assignments = rng.integers(1, 6, 60)
    membership = np.eye(6)[assignments]
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    transitions = membership.T @ bigrams @ membership
    units = (
        assignments,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        self_counts,
    )
    assert find_best_class(transitions, *units).tolist() == [
        find_best_class(transitions, *unit) for unit in zip(*units)
    ]


def test_large_vocabulary_words_are_clustered_individually_by_context(spark):
    # The synthetic words share a suffix, so only context can distinguish nouns from verbs.
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(6000)] for prefix in "nv")
    texts = [f"{noun} {verb}" for noun, verb in zip(nouns, verbs)] * 5 + [
        "rareling"
    ] * 4
    model = train_class_model(make_corpus(spark, texts), classes=3)
    unit_by_word = dict(collect_sorted_rows(model.word_counts, "word", "unit"))
    noun_units, verb_units, (rare_unit,) = (
        [unit_by_word[key] for key in hash_words([word.encode() for word in words])]
        for words in (nouns, verbs, ["rareling"])
    )
    assert len({*noun_units, *verb_units}) == 12_000
    assert rare_unit <= model.units.pools < min(noun_units + verb_units)
    assert set(model.class_of[noun_units]).isdisjoint(model.class_of[verb_units])


def test_join_and_broadcast_paths_give_same_classes_and_scores(
    spark, in_several_partitions
):
    rng = Random(2)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (1 + rank) for rank in range(400)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(300)
    ]
    docs = make_corpus(spark, [*texts, None, "unseen w30 w31"])
    training_docs = make_corpus(spark, texts)
    broadcast_model, join_model = (
        train_class_model(training_docs, 8, pools=4, sweeps=1, broadcast_words=limit)
        for limit in (400, 10)
    )
    assert len(join_model.units.frequent) <= 10 < len(broadcast_model.units.frequent)
    for field in ("class_of", "transitions", "class_words"):
        assert np.array_equal(
            getattr(join_model, field), getattr(broadcast_model, field)
        )
    unit_by_word = dict(collect_sorted_rows(join_model.word_counts, "word", "unit"))
    expected_transitions = np.zeros((8, 8))
    for text in texts:
        classes = join_model.class_of[
            [0, *(unit_by_word[key] for key in hash_words(text.encode().split())), 0]
        ]
        np.add.at(expected_transitions, (classes[:-1], classes[1:]), 1)
    assert np.array_equal(join_model.transitions, expected_transitions)
    expected = collect_by_doc_id(score_texts(docs, broadcast_model))
    assert collect_by_doc_id(score_texts(docs, join_model, 10)) == {
        key: pytest.approx(row, rel=1e-12) for key, row in expected.items()
    }


def test_consecutive_joined_words_count_each_bigram_once(spark, in_several_partitions):
    texts = ["a a a b", "b", "a once b twice twice", "", None, "twice a b a", "b b"]
    broadcast_model, join_model = (
        train_class_model(
            make_corpus(spark, texts), 8, pools=4, sweeps=0, broadcast_words=limit
        )
        for limit in (2, 0)
    )
    assert (len(broadcast_model.units.frequent), len(join_model.units.frequent)) == (
        2,
        0,
    )
    assert join_model.transitions.sum() == sum(len(tokenize(text)) for text in texts)
    assert np.array_equal(join_model.transitions, broadcast_model.transitions)


def test_shuffle_overhead_per_non_broadcast_token_is_bounded(spark, setting):
    disable_auto_broadcast(setting)
    rng = Random(5)
    texts = [
        " ".join(f"c{rng.randrange(10)} w{rng.randrange(5000)}" for _ in range(50))
        for _ in range(1000)
    ]
    shuffle_bytes = []
    for limit in (5010, 10):
        bytes_before = get_shuffle_write_bytes(spark)
        train_class_model(make_corpus(spark, texts), sweeps=0, broadcast_words=limit)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 35 * 50_000


def test_score_is_log_product_of_transition_and_emission_probabilities(
    spark, sentences, model
):
    counts = Counter(token for text in sentences for token in tokenize(text))
    transitions = Counter(
        pair
        for text in sentences
        for pair in pairwise([0, *(class_of(model, word) for word in tokenize(text))])
    )
    texts = ["THE old fox sat", "sat fox old the", ""]
    scores_df = score_texts(make_corpus(spark, texts), model)
    for text, (_, score) in zip(
        texts, collect_sorted_rows(scores_df, "doc_id", "score")
    ):
        expected, prev_class = 0, 0
        for token in tokenize(text):
            curr_class = class_of(model, token)
            class_size = sum(class_of(model, word) == curr_class for word in counts)
            emission = (counts[token] + 1) / (400 + class_size + 1) if token else 1
            expected = expected + math.log10(
                (transitions[prev_class, curr_class] + 1) / (400 + 5) * emission
            )
            prev_class = curr_class
        assert score == pytest.approx(expected)
    assert_tables_equal(
        score_texts(make_corpus(spark, texts), model, broadcast_words=3), scores_df
    )


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_holdout(
    spark, sample_tables
):
    scores_by_id = collect_by_doc_id(class_model_scores(spark, sample_tables))
    rows = read_sample_rows(sample_tables)
    assert_base_scores(
        scores_by_id,
        rows,
        [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2],
    )
    held_out = [row for row in scores_by_id.values() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.2 * sum(
        row["n_tokens"] for row in held_out
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    empty_docs = make_corpus(spark, [])
    scores_df = score_texts(docs, train_class_model(docs, sweeps=1), broadcast_words=10)
    assert scores_df.count() == len(make_edge_case_rows())
    assert_base_scores(
        collect_by_doc_id(scores_df), make_edge_case_rows(), make_edge_case_rows()
    )

    empty_model = train_class_model(empty_docs, sweeps=1)
    assert_base_scores(
        collect_by_doc_id(score_texts(docs, empty_model)), make_edge_case_rows(), []
    )
    assert score_texts(empty_docs, empty_model).isEmpty()
