"""A class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Words are split on ASCII whitespace,
ASCII-lowercased, and identified by a 64-bit hash. Every text ends with a boundary token, which also
serves as the context for its first word.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
    when,
)

from tillbook.llm.batches import (
    TokenizedTexts,
    as_lists,
    hash_words,
    find_sorted_indices,
    slice_text_batches,
)
from tillbook.llm.pair_counts import (
    BUNDLE_SCHEMA,
    PairBucketing,
    bucket_count,
    bundle_pair_counts,
    encode_pair_keys,
)
from tillbook.llm.word_classes import BOUNDARY, fit_exchange_clustering
from tillbook.sources.workspace import materialize_as_parquet

_SUFFIX_BYTES = 3
_RANGE_BITS = 12


class ClusteringUnits(NamedTuple):
    """The units to cluster, in ID order: the boundary, suffix pools of rare words, then other words by hash.

    The `frequent` word hashes and their unit IDs (`numbers`) are broadcast. Any other word falls back to
    its suffix pool unless a later join finds a dedicated unit for it.
    """

    pools: int
    frequent: np.ndarray
    numbers: np.ndarray

    def sequence(
        self, words: TokenizedTexts, frequent_indices: np.ndarray
    ) -> np.ndarray:
        """Concatenate the texts' unit IDs, with a boundary token before, between and after the texts.

        `frequent_indices` holds each vocabulary word's index in `frequent`, or -1 if it is absent.
        """
        units = 1 + _assign_suffix_pools(words, self.pools)
        units[frequent_indices >= 0] = self.numbers[
            frequent_indices[frequent_indices >= 0]
        ]
        return np.insert(units[words.codes], words.offsets, BOUNDARY)


class ClassModel(NamedTuple):
    """Per-word `count` and `unit`, the unit-to-class mapping, class bigram counts and distinct words per class."""

    word_counts: DataFrame
    units: ClusteringUnits
    class_of: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    *,
    pools: int = 1024,
    min_count: int = 5,
    sweeps: int = 4,
    broadcast_words: int = 500_000,
) -> ClassModel:
    """Count all words and bigrams in the corpus and learn word classes by exchange clustering.

    Words seen at least `min_count` times are clustered individually. Rarer words have too few bigrams
    for that, so they are grouped by suffix into `pools` pools, which also cover unseen words. Each word
    keeps its own count. Null texts are treated as empty, and duplicate rows are counted each time.

    Unit IDs are broadcast for up to `broadcast_words` of the most frequent words, and the rest are
    looked up with a join. This cutoff does not affect the model.
    """
    texts = docs.select("text")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, hashes in _tokenize_batches(batches):
            yield pa.record_batch(
                {
                    "word": hashes,
                    "pool": _assign_suffix_pools(words, pools),
                    "count": np.bincount(words.codes),
                }
            )

    word_counts = texts.mapInArrow(count_words, "word long, pool long, count long")
    word_counts = materialize_as_parquet(
        word_counts.groupBy("word", "pool").agg(F.sum("count").alias("count"))
    )
    meets_min_count = col("count") >= min_count
    unpooled, num_unpooled = _assign_unit_ids(
        word_counts.filter(meets_min_count), 1 + pools
    )
    pooled = word_counts.filter(~meets_min_count).select(
        "word", "count", (1 + col("pool")).cast("int").alias("unit")
    )

    can_broadcast_all = num_unpooled <= broadcast_words
    is_frequent = (
        lit(True)
        if can_broadcast_all
        else col("count") >= _find_count_threshold(unpooled, broadcast_words)
    )
    frequent = (
        unpooled.filter(is_frequent).select("word", "unit").toArrow().sort_by("word")
    )
    units = ClusteringUnits(
        pools, frequent["word"].to_numpy(), frequent["unit"].to_numpy()
    )
    num_buckets = bucket_count(word_counts.agg(F.sum("count")).first()[0] or 0)
    bigrams = _count_bigrams(
        texts,
        units,
        None if can_broadcast_all else unpooled.filter(~is_frequent),
        num_buckets,
    )
    unit_to_class, transitions = fit_exchange_clustering(
        bigrams, num_buckets, 1 + pools + num_unpooled, classes, sweeps
    )
    words_per_class = np.bincount(unit_to_class[1 + pools :], minlength=classes)
    for unit, count in pooled.groupBy("unit").count().collect():
        words_per_class[unit_to_class[unit]] += count
    return ClassModel(
        unpooled.unionByName(pooled), units, unit_to_class, transitions, words_per_class
    )


def score_texts(
    docs: DataFrame, model: ClassModel, broadcast_words: int = 500_000
) -> DataFrame:
    """Return each row's `doc_id` with the log10 probability (`score`) and `perplexity` of its full text.

    The output also includes the token count (`n_tokens`), the number of those seen in training (`n_known`),
    the training corpus size (`train_tokens`) and an add-one unigram baseline (`base_score`). Transitions are
    smoothed towards the class priors. Emissions use add-one smoothing, with one unseen-word slot per class.

    Counts and unit IDs are broadcast for up to `broadcast_words` of the most frequent words, which keeps
    hot keys out of the join that looks up the rest. This cutoff does not affect the scores.

    A null or empty text is scored as a lone boundary token, and identical texts get identical scores.
    Duplicate rows and null IDs are preserved, and other columns are ignored. A model trained on an empty
    corpus treats every token as unseen.
    """
    is_frequent = col("count") >= _find_count_threshold(
        model.word_counts, broadcast_words
    )
    frequent = model.word_counts.filter(is_frequent).toArrow().sort_by("word")
    pools = model.units.pools
    unit_to_class = model.class_of
    transition_scores = _compute_transition_scores(model)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            ClusteringUnits(
                pools, frequent["word"].to_numpy(), frequent["unit"].to_numpy()
            ),
            frequent["count"].to_numpy(),
        )
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, frequent_counts = vocab_broadcast.value
        for batch, words, hashes in _tokenize_batches(batches):
            frequent_indices = find_sorted_indices(units.frequent, hashes)
            classes = unit_to_class[units.sequence(words, frequent_indices)]
            log_counts = np.log10(np.append(frequent_counts, 0)[frequent_indices] + 1)[
                words.codes
            ]
            spans = list(pairwise(words.offsets.tolist()))
            rare_positions = [
                np.flatnonzero(log_counts[start:end] == 0) for start, end in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "classes": [
                        classes[start + i : end + i + 2].tobytes()
                        for i, (start, end) in enumerate(spans)
                    ],
                    "log_counts": [log_counts[start:end].sum() for start, end in spans],
                    "rare": as_lists(
                        [
                            hashes[words.codes[start + pos]]
                            for (start, _), pos in zip(spans, rare_positions)
                        ]
                    ),
                    "place": as_lists(rare_positions),
                }
            )

    def sum_transition_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros(len(batch))
            for row, (packed_classes, resolved_units) in enumerate(
                zip(batch["classes"], batch["found"])
            ):
                classes = np.frombuffer(
                    packed_classes.as_py(), unit_to_class.dtype
                ).copy()
                if resolved_units.is_valid:
                    positions, units = (
                        field.to_numpy() for field in resolved_units.values.flatten()
                    )
                    classes[1 + positions] = unit_to_class[units]
                totals[row] = transition_scores[classes[:-1], classes[1:]].sum()
            yield batch.drop_columns(["classes", "found"]).append_column(
                "steps", pa.array(totals)
            )

    encoded_schema = "doc_id long, n_words long, classes binary, log_counts double, rare array<long>, place array<long>"
    encoded = materialize_as_parquet(
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(encode_partition, encoded_schema)
        .withColumn("row", monotonically_increasing_id())
    )
    # Sum as decimals so the result does not depend on row order.
    rare_log_counts = F.sum(log10(col("count") + 1).cast("decimal(18,14)")).cast(
        "double"
    )
    unpooled_units = collect_list(when(col("unit") > pools, struct("place", "unit")))
    rare_word_stats = (
        encoded.select(
            "row", inline(arrays_zip("rare", "place")).alias("word", "place")
        )
        .join(model.word_counts.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            rare_log_counts.alias("rare_log_counts"),
            unpooled_units.alias("found"),
        )
    )
    joined = (
        encoded.drop("place")
        .withColumn("rare", size("rare"))
        .join(rare_word_stats, "row", "left")
    )
    scored = joined.mapInArrow(
        sum_transition_scores,
        joined.drop("classes", "found").withColumn("steps", lit(0.0)).schema,
    )

    train_tokens = int(model.transitions.sum())
    end_tokens = int(model.transitions[BOUNDARY].sum())
    vocab_size = int(model.class_words.sum()) + (end_tokens > 0)
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    score = col("steps") + log_counts
    return scored.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            col("n_words")
            - col("rare")
            + coalesce("rare_known", lit(0))
            + int(end_tokens > 0)
        ).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            + math.log10(end_tokens + 1)
            - n_tokens * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _assign_unit_ids(word_counts: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive `unit` IDs from `first_id` in hash order, and return the words and their row count."""
    with_range = word_counts.withColumn("range", shiftright("word", 64 - _RANGE_BITS))
    range_counts = with_range.groupBy("range").count().toArrow().sort_by("range")
    sizes = range_counts["count"].to_numpy()
    offsets = pa.table(
        {
            "range": range_counts["range"].to_numpy(),
            "start": first_id + np.cumsum(sizes) - sizes,
        }
    )
    unit = (
        col("start")
        + row_number().over(Window.partitionBy("range").orderBy("word"))
        - 1
    )
    with_offset = with_range.join(
        broadcast(word_counts.sparkSession.createDataFrame(offsets)), "range"
    )
    return materialize_as_parquet(
        with_offset.select("word", "count", unit.cast("int").alias("unit"))
    ), int(sizes.sum())


def _count_bigrams(
    texts: DataFrame,
    units: ClusteringUnits,
    unit_lookup: DataFrame | None,
    num_buckets: int,
) -> DataFrame:
    """Return bundled counts of all unit bigrams. `unit_lookup` holds the unpooled words missing from `units`.

    A token missing from `units` is pending until it is joined to `unit_lookup`. It carries both neighbouring
    units through that join, so only a bigram of two pending tokens needs a second join.
    """
    units_broadcast = texts.sparkSession.sparkContext.broadcast(units)
    needs_lookup = unit_lookup is not None

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's unit IDs, a mask of the tokens pending lookup, and the token hashes."""
        for _, words, hashes in _tokenize_batches(batches):
            frequent_indices = find_sorted_indices(
                units_broadcast.value.frequent, hashes
            )
            is_pending = np.insert(
                ((frequent_indices < 0) & needs_lookup)[words.codes],
                words.offsets,
                False,
            )
            yield units_broadcast.value.sequence(
                words, frequent_indices
            ), is_pending, np.insert(hashes[words.codes], words.offsets, 0)

    def count_pairs(pair_keys: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return bundle_pair_counts(
            ((keys, np.ones_like(keys)) for keys in pair_keys),
            PairBucketing(num_buckets),
        )

    def count_resolved_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return count_pairs(
            encode_pair_keys(sequence[:-1], sequence[1:])[
                ~(is_pending[:-1] | is_pending[1:])
            ]
            for sequence, is_pending, _ in encode_batches(batches)
        )

    def count_joined_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_pairs = (["before", "unit"], ["unit", "after"])
        pairs = (
            batch.select(columns).drop_null().columns
            for batch in batches
            for columns in column_pairs
        )
        return count_pairs(
            encode_pair_keys(first.to_numpy(), second.to_numpy())
            for first, second in pairs
        )

    def extract_pending_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sequence, is_pending, hashes in encode_batches(batches):
            positions = np.flatnonzero(is_pending)
            sequence = sequence.astype(np.int32)
            yield pa.record_batch(
                {
                    "word": hashes[positions],
                    "unit": sequence[positions],
                    "before": pa.array(
                        sequence[positions - 1], mask=is_pending[positions - 1]
                    ),
                    "after": sequence[positions + 1],
                    "open_after": pa.array(
                        hashes[positions + 1], mask=~is_pending[positions + 1]
                    ),
                }
            )

    def resolve_units(tokens: DataFrame) -> DataFrame:
        with_lookup = tokens.join(
            unit_lookup.select("word", col("unit").alias("own")), "word", "left"
        )
        return with_lookup.withColumn("unit", coalesce("own", "unit")).drop(
            "word", "own"
        )

    resolved_counts = texts.mapInArrow(count_resolved_pairs, BUNDLE_SCHEMA)
    if not needs_lookup:
        return resolved_counts
    first_pass = resolve_units(
        texts.mapInArrow(
            extract_pending_tokens,
            "word long, unit int, before int, after int, open_after long",
        )
    )
    first_pass = materialize_as_parquet(first_pass)
    is_next_pending = col("open_after").isNotNull()
    still_pending = (
        first_pass.filter(is_next_pending)
        .select("open_after", "after", "unit")
        .toDF("word", "unit", "before")
    )
    joined = first_pass.select(
        "unit", "before", when(~is_next_pending, col("after")).alias("after")
    )
    joined = joined.unionByName(resolve_units(still_pending), allowMissingColumns=True)
    return resolved_counts.unionByName(
        joined.mapInArrow(count_joined_pairs, BUNDLE_SCHEMA)
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        yield batch, words, hash_words(words.vocabulary)


def _assign_suffix_pools(words: TokenizedTexts, pools: int) -> np.ndarray:
    return hash_words([word[-_SUFFIX_BYTES:] for word in words.vocabulary]) % pools


def _find_count_threshold(word_counts: DataFrame, word_budget: int) -> int:
    """Return the lowest count threshold that selects at most `word_budget` words.

    Uses a histogram of word counts, collecting only the highest counts since the rest cannot affect the result.
    """
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .limit(word_budget + 1)
    )
    for count, num_words in histogram.collect():
        word_budget -= num_words
        if word_budget < 0:
            return count + 1
    return 1


def _compute_transition_scores(model: ClassModel) -> np.ndarray:
    """Return, for each class pair (i, j), the log10 probability that an unseen word of class j follows class i."""
    class_counts = model.transitions.sum(axis=1)
    num_classes = len(model.transitions)
    priors = (class_counts + 1) / (class_counts.sum() + num_classes)
    transition_probs = (model.transitions + num_classes * priors) / (
        class_counts[:, None] + num_classes
    )
    emission_denominators = class_counts + model.class_words + 1
    emission_denominators[BOUNDARY] = 1
    return np.log10(transition_probs / emission_denominators)
