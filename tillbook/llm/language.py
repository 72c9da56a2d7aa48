"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams.
An SVM for two similar languages is trained on only those two, so its weights focus on the features that
distinguish them. Each SVM is trained in its own task.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillbook.llm.batches import as_lists, slice_text_batches
from tillbook.llm.corpus import sample_per_label, repartition_small_scan
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.05
# Scales decision values so that a text exactly on an SVM's margin gets a probability of 98%.
_MARGIN_LOGIT = 4.0


class OneVsOneClassifier(NamedTuple):
    """Candidate labels and one SVM weight vector (bias last) per label pair, in `combinations` order."""

    candidates: list[str]
    machines: np.ndarray


class LanguageModel(NamedTuple):
    """A family classifier and one language classifier for each of its families."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]


def train_language_model(
    docs: DataFrame,
    rows_per_side: int = 2000,
    cost: float = 1.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, ignoring rows with a null `lang` or no letters.

    Each side of an SVM uses a random sample of at most `rows_per_side` documents, split evenly
    among its languages. `cost` is the penalty for margin violations. A language missing from `families`
    forms its own family, and a regional tag such as `pt-BR` belongs to its base language's family.
    """
    examples = docs.filter(_has_letter()).select(
        "doc_id", "text", col("lang").alias("label")
    )
    sample = materialize_as_parquet(sample_per_label(examples, rows_per_side))
    code_to_family = {
        code: family for family, codes in families.items() for code in codes
    }
    family_languages: dict[str, list[str]] = {}
    for language in sorted(
        row.label for row in sample.select("label").distinct().collect()
    ):
        code = language.partition("-")[0]
        family_languages.setdefault(code_to_family.get(code, code), []).append(language)

    class_sets = [
        list(family_languages.values()),
        *([[language] for language in family] for family in family_languages.values()),
    ]
    pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    svm_weights = iter(
        _train_pairwise_svms(sample, pairs, rows_per_side, cost) if pairs else []
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            candidates,
            np.array([next(svm_weights) for _ in combinations(candidates, 2)]),
        )
        for candidates in (list(family_languages), *family_languages.values())
    )
    return LanguageModel(family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning `doc_id`, `lang_pred`, `family` and a confidence `score` from 0 to 1.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model is empty.
    Tied votes are broken by the largest minimum margin, then by name. Duplicate rows and null IDs are
    preserved, and other columns are ignored.
    """
    classifiers = [
        tuple(classifier) for classifier in (model.families, *model.languages)
    ]
    classifiers_broadcast = docs.sparkSession.sparkContext.broadcast(classifiers)

    def predict(text: bytes | None) -> tuple[str, float, str | None]:
        (families, weights), *language_classifiers = classifiers_broadcast.value
        if text is None or not families:
            return UNDETERMINED, 0.0, None
        features = _extract_features(text)
        family_index, family_prob = _predict_by_vote(len(families), weights, *features)
        languages, weights = language_classifiers[family_index]
        language_index, language_prob = _predict_by_vote(
            len(languages), weights, *features
        )
        return (
            languages[language_index],
            family_prob * language_prob,
            families[family_index],
        )

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            languages, scores, families = zip(
                *map(predict, _to_lowercase_bytes(batch["text"]))
            )
            columns = [
                batch["doc_id"],
                pa.array(languages),
                pa.array(scores),
                pa.array(families, pa.string()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "family"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), when(_has_letter(), col("text")).alias("text")
    )
    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double, family string"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes | None]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values: square roots of relative n-gram frequencies, and 1 for the bias."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    ngrams = [data]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[offset:])
    # Knuth's multiplicative hash.
    buckets = np.concatenate(ngrams) * np.uint32(2654435761) >> (32 - _FEATURE_BITS)
    counts = np.bincount(buckets, minlength=2**_FEATURE_BITS + 1)
    counts[-1] = len(buckets)
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.int32), np.sqrt(
        counts[indices] / len(buckets), dtype=np.float32
    )


def _predict_by_vote(
    num_classes: int, weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[int, float]:
    """Return the index of the class with the most votes and a probability derived from its minimum margin."""
    if num_classes == 1:
        return 0, 1.0
    margins: list[list[float]] = [[] for _ in range(num_classes)]
    decisions = weights.take(indices, axis=1) @ values
    for (first, second), margin in zip(
        combinations(range(num_classes), 2), decisions.tolist()
    ):
        margins[first].append(margin)
        margins[second].append(-margin)
    best_class = max(
        range(num_classes),
        key=lambda i: (sum(margin > 0 for margin in margins[i]), min(margins[i])),
    )
    return (
        best_class,
        float(1 + np.tanh(_MARGIN_LOGIT * min(margins[best_class]) / 2)) / 2,
    )


def _train_pairwise_svms(
    sample: DataFrame,
    pairs: list[tuple[list[str], list[str]]],
    rows_per_side: int,
    cost: float,
) -> list[np.ndarray]:
    assignments = [
        {
            "machine": svm_id,
            "label": language,
            "sign": sign,
            "quota": max(rows_per_side // len(side), 1),
        }
        for svm_id, pair in enumerate(pairs)
        for sign, side in zip((1, -1), pair)
        for language in side
    ]
    vectors = repartition_small_scan(sample).mapInArrow(
        _vectorize, "label string, draw int, positions array<int>, values array<float>"
    )
    svm_weights = (
        vectors.join(
            prepare_lookup_side(
                sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "label",
        )
        .filter("draw <= quota")
        .groupBy("machine")
        .applyInArrow(
            lambda examples: _train_svm(examples, cost),
            "machine long, weights array<float>",
        )
    )
    return list(svm_weights.toArrow().sort_by("machine")["weights"].to_numpy())


def _vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        indices, values = map(
            as_lists, zip(*map(_extract_features, _to_lowercase_bytes(batch["text"])))
        )
        yield pa.record_batch(
            {
                "label": batch["label"],
                "draw": batch["draw"],
                "positions": indices,
                "values": values,
            }
        )


def _train_svm(examples: pa.Table, cost: float) -> pa.Table:
    """Train a hinge-loss SVM with balanced class weights by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    signs, indices, values = (
        examples[name].to_numpy() for name in ("sign", "positions", "values")
    )
    upper_bounds = cost * len(signs) / (len(signs) + signs * signs.sum())
    weights = np.zeros(2**_FEATURE_BITS + 1, np.float32)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(signs)):
            gradient = signs[row] * (weights[indices[row]] @ values[row]) - 1
            # Every feature vector has a squared norm of 2, including the bias term.
            step = (
                min(max(duals[row] - gradient / 2, 0), upper_bounds[row]) - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices[row]] += np.float32(step * signs[row]) * values[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": as_lists([weights])}
    )
