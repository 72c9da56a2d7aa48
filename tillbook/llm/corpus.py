"""Corpus table schemas and helpers for reading, deduplicating and sampling them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.operators.sizes import estimate_size_bytes, prepare_lookup_side
from tillbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan too small to use all cores, sorting it so that retried tasks see the same row order."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= parallelism * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism, "doc_id").sortWithinPartitions("doc_id", "text")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, choosing the text that sorts last. Only duplicate rows are shuffled."""
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = prepare_lookup_side(counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic random sample of at most `limit` rows per non-null `label`, numbered by `draw`.

    Rows are downsampled before the shuffle, so a task receives little more than `limit` rows per label.
    """
    rates = df.groupBy("label").agg(
        ((limit + 4 * limit**0.5) / count("*")).alias("rate")
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53
    downsampled = (
        df.join(prepare_lookup_side(rates), "label")
        .filter(sample_key < col("rate"))
        .drop("rate")
    )
    sample_rank = row_number().over(Window.partitionBy("label").orderBy(sample_key))
    return downsampled.withColumn("draw", sample_rank).filter(col("draw") <= limit)
