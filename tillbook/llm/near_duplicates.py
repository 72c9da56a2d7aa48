"""Detect near duplicates using bottom-k sketches (Broder, 1997).

1. Sketch each document as the k smallest values of a single hash function over its word shingles.
   Documents with identical shingle sets are collapsed into one.
2. Build an inverted index of sketch values with prefix filtering. Sketches that share t values must share
   one outside the t - 1 most frequent of either, so those are dropped, which also removes boilerplate.
3. Within each posting list, estimate the similarity of sufficiently overlapping sketches from the sketch
   of their union. Pairs that pass form candidate clusters.
4. Within each cluster, verify candidates using the exact Jaccard similarity of their shingles.

Sketches are too coarse to distinguish duplicates from pages that only share a template. For clusters with
many such pages, step 2 is repeated on the full shingle sets to separate them without pairwise comparison.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.batches import (
    TokenizedTexts,
    as_lists,
    combine_hashes,
    sorted_unique,
    slice_text_batches,
)
from tillbook.llm.corpus import deduplicate_by_doc_id
from tillbook.llm.linking import find_components_within_groups, find_component_roots
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>"
_MATRIX_COLUMNS = 4096
_MISSING_VALUE = np.iinfo(np.int32).max


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    sketch_size: int = 64,
    false_negative_rate: float = 1e-6,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. Documents are linked if their shingle sets
    have a Jaccard similarity of at least `percent`. There are no false positives. A pair exactly at the
    threshold is missed with probability below `false_negative_rate`, and more similar pairs far less
    often. Each task holds about twice `block_rows` documents at a time, fewer if they are long.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and is never
    linked. Rows with a null id are never linked either, and are kept with a null component. Rows sharing
    an id are deduplicated to the greatest text. Other columns are ignored; empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    compute_sketches = partial(
        _sketch_partition, shingle_words=shingle_words, sketch_size=sketch_size
    )
    doc_sketches = materialize_as_parquet(
        docs.mapInArrow(compute_sketches, _SKETCH_SCHEMA)
    )
    distinct_sets = materialize_as_parquet(
        doc_sketches.filter("doc_id is not null and n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            any_value("sketch").alias("sketch"),
        )
        .withColumn(
            "needed",
            _min_sketch_overlap(
                col("n_shingles"), percent, sketch_size, false_negative_rate
            ),
        )
    )

    # The upper 32 bits of each hash are enough for ordering and equality when comparing two sketches.
    truncated_hashes = transform(
        "sketch", lambda value: shiftright(value, 32).cast("int")
    ).alias("sketch")
    connect_approx = partial(
        _connect_by_estimate, percent=percent, sketch_size=sketch_size
    )
    sketches = distinct_sets.select("doc_id", "n_shingles", "needed", truncated_hashes)
    candidates = materialize_as_parquet(
        _group_by_first_member(_build_inverted_index(distinct_sets, percent))
    ).withColumn("weight", lit(0))
    clusters = find_components_within_groups(
        candidates, sketches, connect_approx, block_rows, _link_to_first_member
    )

    members = (
        clusters.union(clusters.select("root", "root").distinct())
        .join(
            distinct_sets.select("doc_id", col("n_shingles").alias("weight")), "doc_id"
        )
        .withColumnRenamed("root", "group")
    )
    connect_exact = partial(
        _connect_exactly, percent=percent, shingle_words=shingle_words
    )

    def link_by_full_shingle_sets(fragmented_members: DataFrame) -> DataFrame:
        texts = docs.join(
            prepare_lookup_side(fragmented_members.select("doc_id")),
            "doc_id",
            "left_semi",
        )
        return find_components_within_groups(
            _regroup_by_prefix_filter(texts, shingle_words, percent),
            docs,
            connect_exact,
            block_rows,
        )

    components = find_components_within_groups(
        materialize_as_parquet(members),
        docs,
        connect_exact,
        block_rows,
        link_by_full_shingle_sets,
    )

    duplicate_roots = (
        distinct_sets.join(components, "doc_id", "left")
        .filter("copies > 1 or root is not null")
        .select("digest", coalesce("root", "doc_id").alias("root"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return doc_sketches.join(
        prepare_lookup_side(duplicate_roots), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row, with all columns, for each document kept by `find_near_duplicate_clusters`."""
    duplicate_ids = (
        find_near_duplicate_clusters(docs, shingle_words, percent)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return deduplicate_by_doc_id(docs).join(
        prepare_lookup_side(duplicate_ids), "doc_id", "left_anti"
    )


def _sketch_partition(
    batches: Iterable[pa.RecordBatch], shingle_words: int, sketch_size: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        # ngram_hashes[n][i] is the hash of the n + 1 words starting at position i.
        ngram_hashes = [words.hashes()]
        for n in range(1, shingle_words):
            ngram_hashes.append(
                combine_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][n:])
            )
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            n = max(min(shingle_words, end - start) - 1, 0)
            shingle_sets.append(sorted_unique(ngram_hashes[n][start : end - n]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "sketch": as_lists([hashes[:sketch_size] for hashes in shingle_sets]),
            }
        )


def _min_sketch_overlap(
    set_size: Column, percent: int, sketch_size: int, false_negative_rate: float
) -> Column:
    """Return how many values of the union sketch a set of this size must share with any similar set.

    For large sets this is a quantile of the binomial distribution. Small sets can differ in only a few
    shingles, which gives a tighter, deterministic bound.
    """
    threshold = percent / 100
    pmf = (
        math.comb(sketch_size, n) * threshold**n * (1 - threshold) ** (sketch_size - n)
        for n in range(sketch_size + 1)
    )
    quantile = sum(cdf <= false_negative_rate for cdf in accumulate(pmf))
    full_sketch_bound = greatest(
        lit(max(quantile, 1)), sketch_size - floor(set_size * (100 - percent) / percent)
    )
    return least(ceil(set_size * percent / 100), full_sketch_bound).cast("int")


def _build_inverted_index(sketches: DataFrame, percent: int) -> DataFrame:
    """Build posting lists as rows of `list` and `doc_id`, with one list per value and log2 set size bucket.

    Each set is indexed in every bucket from its own up to that of the largest set it could be similar to.
    `reach` is its maximum overlap with a set that contains none of its rarer values.
    """
    postings = sketches.select("doc_id", explode("sketch").alias("value"))
    doc_frequencies = materialize_as_parquet(
        postings.groupBy("value").count().filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    prefix_length = size("shared") - col("needed") + 1
    set_size = col("n_shingles")
    size_buckets = sequence(
        length(F.bin(set_size)), length(F.bin(floor(set_size * 100 / percent)))
    )
    return materialize_as_parquet(
        postings.join(doc_frequencies, "value")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
        .join(sketches.select("doc_id", "needed", set_size), "doc_id")
        .filter(prefix_length > 0)
        .withColumn("n_shared", size("shared"))
        .select(
            "doc_id",
            set_size,
            "n_shared",
            posexplode(F.slice("shared", 1, prefix_length)).alias("rarer", "value"),
        )
        .withColumn("octave", explode(size_buckets))
        .select(
            xxhash64("value", "octave").alias("list"),
            "doc_id",
            expr("n_shared - rarer").alias("reach"),
        )
    )


def _group_by_first_member(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same smallest `doc_id` into one `group`, dropping singleton lists.

    Near duplicates co-occur in dozens of lists. Merging means their sketches are fetched and compared about once.
    """
    list_stats = postings.groupBy("list").agg(
        F.min("doc_id").alias("group"), count("*").alias("length")
    )
    members = postings.join(
        materialize_as_parquet(list_stats.filter("length > 1").drop("length")), "list"
    )
    return members.select("group", "doc_id").distinct()


def _link_to_first_member(members: DataFrame) -> DataFrame:
    """Link all members to their group's first member. Estimation only prunes exact comparisons, so it can be skipped."""
    return members.filter(col("doc_id") != col("group")).select(
        "doc_id", col("group").alias("root")
    )


def _regroup_by_prefix_filter(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Group texts by their rarest shingles so that any two similar texts share a group (Xiao et al., 2008).

    At similarity t, the smaller of two sets shares at least 2t / (1 + t) of its values. Posting lists in
    which no member can reach that overlap are pruned.
    """
    compute_full_sets = partial(
        _sketch_partition, shingle_words=shingle_words, sketch_size=None
    )
    set_size = col("n_shingles")
    shingle_sets = materialize_as_parquet(
        texts.mapInArrow(compute_full_sets, _SKETCH_SCHEMA)
    ).withColumn("needed", ceil(set_size * percent / 100).cast("int"))
    weights = shingle_sets.select("doc_id", set_size.alias("weight"))
    postings = _build_inverted_index(shingle_sets, percent)
    meets_overlap_bound = col("reach") / col("weight") >= 2 * percent / (100 + percent)
    candidate_lists = prepare_lookup_side(
        postings.join(weights, "doc_id")
        .filter(meets_overlap_bound)
        .select("list")
        .distinct()
    )
    return materialize_as_parquet(
        _group_by_first_member(
            postings.join(candidate_lists, "list", "left_semi")
        ).join(weights, "doc_id")
    )


def _connect_by_estimate(
    sizes: Sequence[int],
    needed: Sequence[int],
    sketches: Sequence[np.ndarray],
    percent: int,
    sketch_size: int,
) -> Iterable[int]:
    if all(
        100 * smaller < percent * larger for smaller, larger in pairwise(sorted(sizes))
    ):
        return range(len(sizes))
    min_overlap = np.maximum.outer(needed, needed)
    passes_size_filter = 100 * np.minimum.outer(
        sizes, sizes
    ) >= percent * np.maximum.outer(sizes, sizes)

    def check_union_overlap(node: int, neighbors: np.ndarray) -> np.ndarray:
        merged = np.full((len(neighbors), 2 * sketch_size), _MISSING_VALUE, np.int32)
        merged[:, : len(sketches[node])] = sketches[node]
        for row, neighbor in zip(merged, neighbors):
            row[-len(sketches[neighbor]) :] = sketches[neighbor]
        merged.sort(axis=1)
        in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _MISSING_VALUE)
        in_union_sketch = np.cumsum(~in_both, axis=1) < sketch_size
        return (in_both & in_union_sketch).sum(axis=1) >= min_overlap[node, neighbors]

    return find_component_roots(
        passes_size_filter & (_count_pairwise_overlaps(sketches) >= min_overlap),
        check_union_overlap,
    )


def _connect_exactly(
    texts: Sequence[str], percent: int, shingle_words: int
) -> Iterable[int]:
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = []
    for text in texts:
        words = text.encode().lower().split()
        shingles = set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )
        shingle_sets.append(
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
        )
    sizes = [len(shingles) for shingles in shingle_sets]
    overlaps = _count_pairwise_overlaps(shingle_sets)
    return find_component_roots(
        100 * overlaps >= percent * (np.add.outer(sizes, sizes) - overlaps)
    )


def _count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of sets by multiplying their incidence matrix in chunks."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(value_set) for value_set in sets])[
        order
    ]
    equals_previous = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, columns[-1] + 1 if len(columns) else 0, _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        chunk = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
        chunk[set_ids[start:end], columns[start:end] - offset] = 1
        counts += (chunk @ chunk.T).astype(np.int64)
    return counts
