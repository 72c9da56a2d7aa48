"""Tests for language identification on the sample dataset and on synthetic languages."""

from random import Random

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    make_doc,
    make_edge_case_corpus,
    read_sample_rows,
)
from tillbook.llm.corpus import sample_per_label
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.queries import document_languages

# Synthetic vocabularies. Languages in the same family differ by only a few words.
NORDIC = "og det er en til som har med for den".split() * 3
IBERIAN = "que de la por para como mas este".split() * 3
VOCABULARIES = {
    "da": [*NORDIC, "hvad", "efter", "noget", "meget"],
    "nb": [*NORDIC, "hva", "etter", "noe", "mye"],
    "nn": [*NORDIC, "kva", "ikkje", "noko", "mykje"],
    "es": [*IBERIAN, "también", "muy", "año"],
    "pt-BR": [*IBERIAN, "também", "muito", "não"],
    "ja": "これ は 日本語 の 文 です".split(),
}


def make_multilingual_docs(seed, docs_per_language):
    rng = Random(seed)
    languages = [
        language for language in VOCABULARIES for _ in range(docs_per_language)
    ]
    texts = (
        " ".join(rng.choices(VOCABULARIES[language], k=80)) for language in languages
    )
    return [
        make_doc(doc_id, text, lang=languages[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_distinguishes_similar_languages_within_family(spark):
    model = train_language_model(
        make_corpus(spark, make_multilingual_docs(1, 60)), rows_per_side=45
    )
    assert model.families.candidates == ["germanic", "romance", "ja"]
    assert [len(classifier.machines) for classifier in model.languages] == [3, 1, 0]

    test_rows = make_multilingual_docs(2, 30)
    predictions = collect_by_doc_id(
        identify_languages(make_corpus(spark, test_rows).drop("lang", "source"), model)
    )
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in test_rows
    ) >= 0.97 * len(test_rows)


def test_sample_holdout_accuracy(spark, sample_tables):
    predictions = collect_by_doc_id(document_languages(spark, sample_tables))
    pairs = [
        (predictions[row["doc_id"]], row["lang"])
        for row in read_sample_rows(sample_tables)
    ]
    is_correct = [
        row["lang_pred"] == language for row, language in pairs if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_sampling_caps_rows_per_label_and_keeps_all_rare_rows(spark):
    df = spark.range(9000).selectExpr(
        "id as doc_id", "'a' as text", "if(id < 7, 'rare', 'common') as label"
    )
    assert collect_sorted_rows(sample_per_label(df, 50).groupBy("label").count()) == [
        ("common", 50),
        ("rare", 7),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    result = identify_languages(docs, train_language_model(docs))
    assert collect_sorted_rows(
        result.filter("lang_pred != 'en'"), "doc_id", "lang_pred", "score"
    ) == [(n, "und", 0) for n in (1, 2, 3)]
    assert result.count() == docs.count()

    empty_model = train_language_model(make_corpus(spark, []))
    assert set(
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred")
    ) == {("und",)}
    assert identify_languages(make_corpus(spark, []), empty_model).isEmpty()
