"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Toxic text often mentions an identity group, so a naive classifier learns to flag the mention itself. Each
labelled sentence with an identity term is paired with counterfactuals that substitute other terms, and the
squared difference of their logits is added to the loss of a sparse logistic regression. The features are
unigrams, bigrams, stems, the number of distinct words per stem, and text length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, try_divide

from tillbook.llm.batches import (
    TokenizedTexts,
    as_lists,
    combine_hashes,
    hash_words,
    find_sorted_indices,
    sorted_unique,
    slice_text_batches,
)
from tillbook.llm.corpus import sample_per_label, repartition_small_scan
from tillbook.llm.identity_terms import IDENTITY_TERMS
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_EXAMPLE_SCHEMA = (
    "label boolean, features array<long>, swapped array<long>, share double"
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_STEM_LENGTHS = range(4, 9)
# Cap on distinct words counted per stem. One word may match a stem by chance, but several rarely do.
_WORDS_PER_STEM = 3
_TYPICAL_FEATURE_COUNT = 500
_MAX_SWEEPS = 100
_FULL_SWEEP_INTERVAL = 20
_CONVERGENCE_TOLERANCE = 1e-3


class ToxicityModel(NamedTuple):
    """Model parameters: sorted feature hashes, their weights, the intercept and the length feature's weight."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    size_weight: float = 0.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 5.0,
    reg_param: float = 0.002,
    rows_per_label: int = 5000,
    max_features: int = 2048,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a classifier on the documents whose id has a non-null `toxic` value in `labels`.

    `pairing` is the weight of the counterfactual penalty. `reg_param` is the elastic-net penalty for the
    feature with the highest chi-squared statistic; weaker features are penalized more. Training uses a
    random sample of at most `rows_per_label` documents per class and its top `max_features` features.
    Together, these two limits bound driver memory.

    An id with conflicting labels is toxic, null ids are unlabelled, null text is treated as empty, and
    documents are not deduplicated. Without toxic examples, the model scores every text below 0.5.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("label"))
    )
    labelled_docs = docs.select("doc_id", "text").join(
        prepare_lookup_side(doc_labels), "doc_id"
    )
    sample = materialize_as_parquet(sample_per_label(labelled_docs, rows_per_label))
    featurize = partial(_build_examples, identity_terms=identity_terms)
    examples = materialize_as_parquet(
        repartition_small_scan(sample).mapInArrow(featurize, _EXAMPLE_SCHEMA)
    )
    labelled_examples = examples.filter(col("label").isNotNull())
    num_toxic, num_clean = labelled_examples.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    if not num_toxic or not num_clean:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            math.log((num_toxic + 0.5) / (num_clean + 1)),
        )

    features, chi_squared = _select_top_features(
        labelled_examples, num_toxic, num_clean, max_features
    )
    select_features = partial(_filter_features, features=features)
    rows = examples.mapInArrow(
        select_features,
        "label boolean, plus array<int>, minus array<int>, size double, share double",
    )
    group_keys = rows.columns[:-1]
    weighted_rows = (
        rows.groupBy(*group_keys)
        .agg(F.sum("share").alias("share"))
        .orderBy(*group_keys)
        .toArrow()
    )
    weights, intercept, size_weight = _fit(
        weighted_rows,
        reg_param * (chi_squared.max(initial=0) / chi_squared) ** 2,
        pairing,
    )
    # Correct for the different per-class sampling rates, which only bias the intercept.
    label_counts = dict(labelled_docs.groupBy("label").count().collect())
    intercept += math.log(
        label_counts[True] / num_toxic * num_clean / label_counts[False]
    )
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], intercept, size_weight
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, document-level toxicity probability `score`, and `predicted` label.

    Features are binary, ignoring position and frequency; a log-length term corrects for long texts matching
    more features by chance. Null or empty text has no features, and a score of exactly 0.5 predicts 1.
    Duplicate rows and null ids are preserved; other columns are ignored.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            feature_sets = _extract_features(batch["text"])
            logits = np.array(
                [
                    model.weights[
                        find_sorted_indices(features, model.features) >= 0
                    ].sum()
                    for features in feature_sets
                ]
            )
            logits += model.intercept + model.size_weight * _length_feature(
                np.array(list(map(len, feature_sets)))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
            )

    scores = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _length_feature(feature_counts: np.ndarray) -> np.ndarray:
    """Compute log length: zero for a typical text, and nearly flat for short ones so brevity never implies toxicity."""
    return np.log((feature_counts / _TYPICAL_FEATURE_COUNT + 1) / 2)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(_normalize_texts(texts))
    unigrams = words.hashes()
    bigrams = combine_hashes(unigrams[:-1], unigrams[1:])
    vocabulary = pa.array(words.vocabulary, pa.string())
    stems = np.stack(
        [
            ~TokenizedTexts(pc.utf8_slice_codeunits(vocabulary, 0, length)).hashes()
            for length in _STEM_LENGTHS
        ],
        axis=1,
    )
    stem_mask = pc.utf8_length(vocabulary).to_numpy()[:, None] >= np.array(
        _STEM_LENGTHS
    )

    def extract_doc_features(start: int, end: int) -> np.ndarray:
        codes = sorted_unique(words.codes[start:end])
        doc_stems = np.sort(stems[codes][stem_mask[codes]])
        repeated_stems = (
            doc_stems[lag:][doc_stems[lag:] == doc_stems[:-lag]] + lag
            for lag in range(1, _WORDS_PER_STEM)
        )
        return sorted_unique(
            np.concatenate(
                [
                    unigrams[start:end],
                    bigrams[start : max(start, end - 1)],
                    doc_stems,
                    *repeated_stems,
                ]
            )
        )

    return [
        extract_doc_features(start, end)
        for start, end in pairwise(words.offsets.tolist())
    ]


def _build_examples(
    batches: Iterable[pa.RecordBatch], identity_terms: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Emit a labelled row per document and an unlabelled row of feature differences per counterfactual pair."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    term_hashes = sorted_unique(hash_words([term.encode() for term in substitutes]))
    for batch in slice_text_batches(batches):
        features = _extract_features(batch["text"])
        swapped = [np.empty(0, np.int64)] * len(batch)
        sample_weights = [1.0] * len(batch)
        sentence_counts = Counter(
            sentence
            for text, doc_features in zip(batch["text"], features)
            if (find_sorted_indices(doc_features, term_hashes) >= 0).any()
            for sentence in _normalize_texts(
                pa.array(_SENTENCE_END.split(text.as_py()))
            ).to_pylist()
        )
        for sentence, count in sentence_counts.items():
            words = sentence.split()
            for term in substitutes.keys() & words:
                variants = [
                    " ".join(new_term if word == term else word for word in words)
                    for new_term in (term, *substitutes[term])
                ]
                original, *counterfactuals = _extract_features(pa.array(variants))
                for counterfactual in counterfactuals:
                    features.append(
                        np.setdiff1d(original, counterfactual, assume_unique=True)
                    )
                    swapped.append(
                        np.setdiff1d(counterfactual, original, assume_unique=True)
                    )
                    sample_weights.append(count / len(counterfactuals))
        labels = pa.concat_arrays(
            [batch["label"], pa.nulls(len(sample_weights) - len(batch), pa.bool_())]
        )
        yield pa.record_batch(
            {
                "label": labels,
                "features": as_lists(features),
                "swapped": as_lists(swapped),
                "share": sample_weights,
            }
        )


def _select_top_features(
    labelled_examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features overrepresented in toxic documents, sorted by hash, and their chi-squared statistics."""
    counts = (
        labelled_examples.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            count_if("label").cast("double").alias("toxic"),
            F.count("*").cast("double").alias("all"),
        )
    )
    num_docs = num_toxic + num_clean
    doc_freq = col("all")
    excess = col("toxic") * num_docs - doc_freq * num_toxic
    statistic = try_divide(
        num_docs * excess * excess,
        doc_freq * (num_docs - doc_freq) * num_toxic * num_clean,
    ).alias("statistic")
    top_features = (
        counts.filter(excess > 0)
        .select("feature", statistic)
        .orderBy(desc("statistic"), "feature")
        .limit(limit)
    )
    table = top_features.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["statistic"].to_numpy()


def _filter_features(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def to_feature_indices(column: pa.Array) -> pa.Array:
        indices_per_row = (
            find_sorted_indices(features, hashes)
            for hashes in column.to_numpy(zero_copy_only=False)
        )
        return as_lists(
            [indices[indices >= 0].astype(np.int32) for indices in indices_per_row]
        )

    for batch in filter(len, batches):
        plus = to_feature_indices(batch["features"])
        minus = to_feature_indices(batch["swapped"])
        size = _length_feature(batch["features"].value_lengths().to_numpy())
        yield pa.record_batch(
            {
                "label": batch["label"],
                "plus": plus,
                "minus": minus,
                "size": size,
                "share": batch["share"],
            }
        )


def _fit(
    rows: pa.Table, penalties: np.ndarray, pairing: float
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, intercept and length weight by coordinate descent.

    Labelled rows use logistic loss, and counterfactual pairs use the squared logit difference. Feature
    weights are constrained to be non-negative, so benign words cannot offset toxic ones.
    """
    is_pair = rows["label"].is_null().to_numpy()
    targets = rows["label"].fill_null(False).to_numpy()
    sample_weights = rows["share"].to_numpy()
    labelled_indices = np.flatnonzero(~is_pair)
    num_features = len(penalties)
    columns = [
        *_to_sparse_columns(rows, num_features),
        (labelled_indices, np.ones(len(labelled_indices))),
        (labelled_indices, rows["size"].to_numpy()[labelled_indices]),
    ]
    lasso = np.append(penalties, [0, 0])
    ridge = np.append(penalties, [1e-6, 1])
    lower_bounds = np.append(np.zeros(num_features), [-np.inf, -np.inf])
    weights = np.zeros(len(columns))
    logits = np.zeros(len(rows))
    order = np.argsort(lasso, kind="stable")
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_INTERVAL == 0
        previous_weights = weights.copy()
        for column in order if is_full_sweep else order[weights[order] != 0]:
            row_indices, values = columns[column]
            probs = _sigmoid(logits[row_indices])
            pair_mask = is_pair[row_indices]
            weighted_values = values * sample_weights[row_indices]
            gradient = (
                np.where(
                    pair_mask,
                    2 * pairing * logits[row_indices],
                    probs - targets[row_indices],
                )
                @ weighted_values
            )
            hessian = (
                np.where(pair_mask, 2 * pairing, probs * (1 - probs))
                @ (values * weighted_values)
                + ridge[column]
            )
            newton_step = (
                -(gradient + lasso[column] + ridge[column] * weights[column]) / hessian
            )
            step = max(min(newton_step, 1), -1, lower_bounds[column] - weights[column])
            weights[column] += step
            logits[row_indices] += step * values
        if (
            is_full_sweep
            and np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights[:num_features], *weights[num_features:].tolist()


def _to_sparse_columns(
    rows: pa.Table, num_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and signs of each feature's nonzero entries."""
    sides = [rows[side].combine_chunks() for side in ("plus", "minus")]
    features = np.concatenate([side.flatten().to_numpy() for side in sides])
    row_indices = np.concatenate(
        [side.value_parent_indices().to_numpy() for side in sides]
    )
    signs = np.repeat([1.0, -1.0], [len(side.flatten()) for side in sides])
    order = np.argsort(features, kind="stable")
    offsets = np.searchsorted(features[order], np.arange(num_features + 1))
    return [
        (row_indices[order[start:end]], signs[order[start:end]])
        for start, end in pairwise(offsets)
    ]
