"""Corpus preparation pipeline: filter, deduplicate, pseudonymize, mix and pack documents for training.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All stages
except the last preserve the input schema. See each stage's underlying operator for how it handles nulls,
empty and long texts, ties, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.corpus import read_corpus, repartition_small_scan
from tillbook.llm.mixing import cyclic_weights, mix
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import (
    get_default_tokenizer_path,
    pack_documents,
    with_checksum,
)
from tillbook.llm.personal_data import pseudonymize_documents
from tillbook.llm.quality import filter_by_quality
from tillbook.llm.queries import SOURCE_WEIGHTS, get_surrogate_key
from tillbook.sources.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(repartition_small_scan(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(repartition_small_scan(docs))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return pseudonymize_documents(repartition_small_scan(docs), get_surrogate_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep the original doc_id."""
    return mix(repartition_small_scan(docs), cyclic_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their IDs, into 2,048-token sequences."""
    return with_checksum(
        pack_documents(repartition_small_scan(docs), get_default_tokenizer_path())
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
