"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those closest to a uniform rate in
relative entropy are `base_rate * exp(multiplier * size)`, capped at the maximum number of copies.
Newton's method finds the multipliers that minimize the convex dual. Rates are then rounded to integer
copy counts while preserving each source's total. The result is a few parameters per source, so each
document's copy count can be computed map-side.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.expressions import split_words
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.operators.skew import null_safe_join, with_running_total
from tillbook.sources.workspace import materialize_as_parquet

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightingFn = Callable[[DataFrame], DataFrame]

_MAX_ITERATIONS = 100
_RELATIVE_TOLERANCE = 1e-6


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFn:
    """Return a function that assigns weights by source name. Use the key `None` for the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightingFn:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns({"unnamed": isnull("source"), "one": lit(1)})
        ranked = with_running_total(
            rank_input, ["one"], ["unnamed", "source"], "one", "rank"
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting_fn: WeightingFn,
    budget: float = 1.5,
    max_copies: int = 2,
    size_exponent: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `size` in words, source size and `target`, `rate`, `copies` and words `taken`.

    `budget` times the total word count is allocated to sources by weight. Each target is capped at
    `max_copies` times the source size; the excess is redistributed, or dropped if all sources are capped.
    A source's sampled word count differs from its target by at most half a document.

    Rates depend on `size ** size_exponent`. At 1, documents are weighted equally in the entropy, so long
    ones absorb most of the adjustment. At 0, words are weighted equally and each source has a single rate.

    Null sources and null ids are treated as regular values. Null or empty text has size 0 and no copies.
    Rows with the same id, source and text are collapsed into one with an `occurrences` count; `copies` and
    `taken` are per occurrence. Ties are broken by a hash of the row and `seed`, so results are
    deterministic. Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    plan = _with_copies(
        doc_sizes, doc_sizes, weighting_fn, budget, max_copies, size_exponent
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
        "occurrences",
    )


def mix(
    docs: DataFrame,
    weighting_fn: WeightingFn,
    budget: float = 1.5,
    max_copies: int = 2,
    size_exponent: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, leaving all columns unchanged.

    Texts are joined to one row per source, so they are only shuffled if there are too many sources to broadcast.
    """
    df = docs.select(struct("*").alias("row"), *_sampling_columns(seed))
    plan = _with_copies(
        df,
        _compute_document_sizes(docs, seed),
        weighting_fn,
        budget,
        max_copies,
        size_exponent,
    )
    return plan.select(inline(array_repeat("row", col("copies"))))


def _sampling_columns(seed: int) -> list[Column]:
    """Return the columns that determine a document's copy count."""
    size = F.size(split_words(col("text"))).cast("long")
    fingerprint = xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")
    return [col("source"), size.alias("size"), fingerprint.alias("fingerprint")]


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    df = docs.select("doc_id", *_sampling_columns(seed))
    doc_sizes = materialize_as_parquet(
        df.groupBy(*df.columns).agg(count("*").alias("occurrences"))
    )
    return doc_sizes.withColumn("words", col("size") * col("occurrences"))


def _with_copies(
    df: DataFrame,
    doc_sizes: DataFrame,
    weighting_fn: WeightingFn,
    budget: float,
    max_copies: int,
    size_exponent: float,
) -> DataFrame:
    """Add source statistics, `rate` and `copies` to `df`, using the mix computed from `doc_sizes`.

    `df` must already have the sampling columns.
    """
    histogram = materialize_as_parquet(
        doc_sizes.groupBy("source", "size").agg(F.sum("words").alias("words"))
    )
    sources = materialize_as_parquet(
        histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    )

    base_rate = min(budget, max_copies)
    feature = F.pow("size", lit(size_exponent))
    rate = least(lit(float(max_copies)), base_rate * exp(col("multiplier") * feature))
    rate = when((col("size") > 0) & (col("target") > 0), rate).otherwise(0.0)
    targets = _with_targets(
        materialize_as_parquet(weighting_fn(sources)), budget, max_copies
    )
    multipliers = _solve_dual(histogram, targets, rate, feature, base_rate, max_copies)

    def with_rate_and_priority(
        input_df: DataFrame, source_params: DataFrame
    ) -> DataFrame:
        joined = null_safe_join(input_df, source_params, ["source"], "inner")
        return _with_sampling_priority(
            joined.withColumn("rate", F.round(rate, 9)), max_copies
        )

    cutoffs = _compute_rounding_cutoffs(
        with_rate_and_priority(doc_sizes, prepare_lookup_side(multipliers))
    )
    within_cutoff = struct("priority", "fingerprint") <= struct(
        "last_priority", "last_fingerprint"
    )
    should_round_up = col("can_rise") & (
        within_cutoff | col("fingerprint").eqNullSafe(col("closer"))
    )
    sampling_params = prepare_lookup_side(
        null_safe_join(multipliers, cutoffs, ["source"], "inner")
    )
    return with_rate_and_priority(df, sampling_params).withColumn(
        "copies", col("whole") + should_round_up.cast("int")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources exhaust the budget."""
    weight = col("weight")
    max_words = col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_expr = budget * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped), remaining_expr, F.sum(when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(max_words, weight * words_per_weight).alias("target"),
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    rate: Column,
    feature: Column,
    base_rate: float,
    max_copies: int,
) -> DataFrame:
    """Solve for each source's `multiplier`. Each document has one source, so the Hessian is diagonal.

    One aggregation per iteration computes the gradient and curvature. The rate cap makes the curvature
    discontinuous, so fall back to bisection when a Newton step would leave the bracketing interval.
    """
    multiplier = col("multiplier")
    target = col("target")
    gradient = col("gradient")
    max_multiplier = math.log(max_copies / base_rate) + 1
    state = targets.withColumns(
        {
            "multiplier": when(
                target >= max_copies * col("source_size"), max_multiplier
            ).otherwise(0.0),
            "low": least(
                log(try_divide(target, base_rate * col("source_size"))), lit(0.0)
            )
            - 1,
            "high": lit(max_multiplier),
        }
    )
    state_columns = state.columns

    converged = F.abs(gradient) <= greatest(lit(0.5), _RELATIVE_TOLERANCE * target)
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton_update = multiplier - try_divide(gradient, col("curvature"))
    next_multiplier = (
        when(converged, multiplier)
        .when((newton_update > low) & (newton_update < high), newton_update)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            null_safe_join(histogram, state, ["source"], "inner")
            .groupBy(*state_columns)
            .agg(
                (F.sum(col("words") * rate) - target).alias("gradient"),
                F.sum(when(rate < max_copies, col("words") * rate * feature)).alias(
                    "curvature"
                ),
            )
        )
        state = materialize_as_parquet(
            derivatives.withColumns(
                {
                    "multiplier": next_multiplier,
                    "low": low,
                    "high": high,
                    "solved": converged,
                }
            )
        )
        if state.filter(~col("solved")).isEmpty():
            return state.select(*targets.columns, "multiplier")
    raise ArithmeticError(
        f"the sampling rates did not settle in {_MAX_ITERATIONS} steps"
    )


def _with_sampling_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the rate's floor (`whole`), round-up eligibility (`can_rise`) and a random `priority` favoring large fractions."""
    rate_floor = floor("rate").cast("int")
    fraction = col("rate") - rate_floor
    uniform_draw = (shiftrightunsigned("fingerprint", 12) + 0.5) / 2.0**52
    priority = coalesce(
        try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction),
        lit(math.inf),
    )
    can_round_up = (rate_floor < max_copies) & (col("size") > 0)
    return df.withColumns(
        {"whole": rate_floor, "can_rise": can_round_up, "priority": priority}
    )


def _compute_rounding_cutoffs(prioritized: DataFrame) -> DataFrame:
    """Compute per-source round-up cutoffs, using Pareto sampling (Rosén, 1997) to fill the remainder.

    Documents are selected in priority order while their words fit, up to `last_priority` and
    `last_fingerprint`. `closer` is the fingerprint of the one document that best fills the remaining gap.
    """
    sort_columns = ["priority", "fingerprint", "doc_id"]
    remainder = (F.max("target") - F.sum(col("whole") * col("words"))).alias(
        "remainder"
    )
    remainders = prepare_lookup_side(prioritized.groupBy("source").agg(remainder))
    extra_words = when(col("can_rise"), col("words")).otherwise(0).alias("spare")
    running_totals = with_running_total(
        prioritized.select("source", *sort_columns, extra_words),
        ["source"],
        sort_columns,
        "spare",
        "reached",
    )

    fits_remainder = col("reached") <= col("remainder")
    last_selected = F.max(when(fits_remainder, struct("priority", "fingerprint")))
    cutoffs = prepare_lookup_side(
        null_safe_join(running_totals, remainders, ["source"], "inner")
        .groupBy("source", "remainder")
        .agg(
            last_selected["priority"].alias("last_priority"),
            last_selected["fingerprint"].alias("last_fingerprint"),
            (
                col("remainder")
                - F.max(when(fits_remainder, col("reached")).otherwise(0))
            ).alias("gap"),
        )
    )
    abs_error = F.abs(col("gap") - col("spare"))
    best_fit_docs = (
        null_safe_join(running_totals, cutoffs, ["source"], "inner")
        .filter((col("spare") > 0) & ~fits_remainder & (abs_error < col("gap")))
        .groupBy("source")
        .agg(min_by("fingerprint", struct(abs_error, "reached")).alias("closer"))
    )
    return null_safe_join(
        cutoffs.drop("remainder", "gap"),
        prepare_lookup_side(best_fit_docs),
        ["source"],
        "left",
    )
