"""Join helpers with a broadcast size limit. The limit affects the query plan, never the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillbook.sources.workspace import materialize_as_parquet

# Session config key for the maximum broadcast size in bytes.
BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Estimated size of a fixed-width value and per-row index overhead in a broadcast table.
_VALUE_BYTES = 16
_ROW_BYTES = 32


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_within_limit(
    df: DataFrame, row_bound: int, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if the estimated maximum size is below the limit; otherwise allow a shuffle join."""
    estimated_bytes = (
        row_bound * (_ROW_BYTES + len(df.columns) * _VALUE_BYTES) + text_bytes
    )
    return broadcast(df) if estimated_bytes < _get_broadcast_limit(df) else df


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose other side may have a hot key.

    `df` is materialized and measured. If it is small enough, it is broadcast to avoid shuffling the
    other side. Otherwise both sides are shuffled and Spark splits the skewed partition at runtime,
    which it can't do when one side is the direct output of an aggregation.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise TypeError("only rows of plain values can be measured")
    df = materialize_as_parquet(df)
    text_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_count, *text_bytes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in text_cols)
    ).first()
    return broadcast_within_limit(df, row_count, sum(size or 0 for size in text_bytes))


def with_may_match(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `may_match`, true for every row that a semi join with `keys` would keep. False positives are possible.

    `df` is never shuffled, regardless of key cardinality or skew. The keys populate a single-hash
    Bloom filter whose number of 64-bit words depends only on the broadcast limit.
    """
    key_hash = xxhash64(*keys.columns)
    max_words = max(1, _get_broadcast_limit(df) // (2 * _VALUE_BYTES))
    bit_position = {
        "word": pmod(shiftright(key_hash, 6), lit(max_words)),
        "bit": pmod(key_hash, lit(64)).cast("int"),
    }
    bloom_filter = (
        keys.withColumns(bit_position)
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    joined = df.withColumns(bit_position).join(broadcast(bloom_filter), "word", "left")
    return joined.select(
        *df.columns, getbit("bits", "bit").eqNullSafe(1).alias("may_match")
    )


def prefilter_for_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows that match none of the keys, so that a join with a batch doesn't shuffle a whole table."""
    return with_may_match(df, keys).filter("may_match").drop("may_match")
