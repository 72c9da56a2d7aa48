"""Queries that run each corpus operator with its standard settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm.class_model import score_texts, train_class_model
from tillbook.llm.corpus import read_corpus, repartition_small_scan
from tillbook.llm.expressions import in_fold
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import cyclic_weights, plan_mix
from tillbook.llm.near_duplicates import find_near_duplicate_clusters
from tillbook.llm.neighbours import quantize_embeddings, top_inner_products
from tillbook.llm.packing import (
    get_default_tokenizer_path,
    pack_documents,
    with_checksum,
)
from tillbook.llm.personal_data import pseudonymize
from tillbook.llm.quality import assess_quality
from tillbook.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_ENV_VAR = "TILLBOOK_SURROGATE_KEY"


def get_surrogate_key() -> bytes:
    """Return the secret key from `TILLBOOK_SURROGATE_KEY`, falling back to a public key for testing only."""
    return os.environ.get(SURROGATE_KEY_ENV_VAR, "public trial key").encode()


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's failure rate and blocked flag, and whether it is kept."""
    return assess_quality(_read_documents(spark, data_dir))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's licence statements, their positions, and how they differ from the standard text."""
    return scan_licenses(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels for evaluation."""
    held_out = in_fold(col("doc_id"), 5, 0)
    model = train_toxicity(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~held_out),
    )
    return _with_held_out_flag(
        score_toxicity(_read_documents(spark, data_dir), model), held_out
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return with_checksum(
        pack_documents(_read_documents(spark, data_dir), get_default_tokenizer_path())
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, holding out a quarter of the documents for evaluation."""
    held_out = in_fold(col("doc_id"), 4, 2)
    model = train_language_model(read_corpus(spark, data_dir).filter(~held_out))
    return _with_held_out_flag(
        identify_languages(_read_documents(spark, data_dir), model), held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on shared two-word shingles."""
    return find_near_duplicate_clusters(
        _read_documents(spark, data_dir), shingle_words=2
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data and secrets replaced by surrogates."""
    return pseudonymize(_read_documents(spark, data_dir), get_surrogate_key())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product after quantization."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a class bigram model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(col("doc_id"), 7, 2)
    return _with_held_out_flag(
        score_texts(docs, train_class_model(docs.filter(~held_out))), held_out
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights cycling through 5, 2, 1."""
    return plan_mix(_read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir))


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
