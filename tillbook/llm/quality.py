"""Rule-based document quality filtering and host-level blocking.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts. This keeps a small host
from being blocked over two bad pages, while a large host's estimate is dominated by its own documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from tillbook.llm.expressions import WORD, let, split_words
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    max_host_failure_rate: float = 0.5


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(?:www|m)\.(?=.+\.)|\.$", ""
    )


def assess_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, failed rules, smoothed host failure rate and `kept` flag.

    A document is kept if it passes every rule and its host isn't blocked. `base_failed` flags documents
    that are too short or too repetitive. Null or empty text has all-zero metrics and is too short; long
    texts are measured in full. A null host has no failure rate and is never blocked. A rate exactly at
    the threshold passes. Duplicate rows are counted and returned once per occurrence, null ids are
    preserved, and other columns are ignored.
    """
    return (
        _apply_quality_rules(docs, ["doc_id"], host, rules)
        .select("row.doc_id", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` keeps, with all input columns regardless of name. No text is shuffled."""
    return _apply_quality_rules(docs, ["*"], host, rules).filter("kept").select("row.*")


def assess_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's posterior mean failure rate and blocked flag from rows of `host` and `failed`."""
    by_host = outcomes.filter(col("host").isNotNull()).groupBy("host")
    host_counts = materialize_as_parquet(
        by_host.agg(
            F.count("*").alias("documents"), count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_blocked"),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for true host failure rates using Kleinman's method of moments for unequal sample sizes.

    Only variance beyond binomial noise (overdispersion) counts. If there is none, the prior strength
    equals the corpus size; it is always equivalent to at least two documents.
    """
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_squared_sizes, weighted_squared_rates = (
        host_counts.agg(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = total_failures / total_docs
    binomial_variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates
        - total_docs * mean**2
        - binomial_variance * (num_hosts - 1)
    )
    max_overdispersion = binomial_variance * (
        total_docs - sum_squared_sizes / total_docs - (num_hosts - 1)
    )
    prior_strength = max(
        2.0,
        (
            min(total_docs, max_overdispersion / overdispersion - 1)
            if overdispersion > 0
            else total_docs
        ),
    )
    return mean * prior_strength, (1 - mean) * prior_strength


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_columns: Sequence[str],
    host: Column | str,
    rules: QualityRules,
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    metrics = _compute_text_metrics(coalesce("text", lit("")), rules.repeat_window)
    metrics_df = docs.select(
        struct(*passthrough_columns).alias("row"),
        host.alias("host"),
        inline(array(metrics)),
    )

    n_words = col("n_words")
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
    }
    failed_rules = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    checked_df = materialize_as_parquet(metrics_df).withColumns(
        {
            "base_failed": failure_conditions["too_short"]
            | failure_conditions["repetitive"],
            "failed_rules": failed_rules,
        }
    )
    has_failures = F.size("failed_rules") > 0
    host_status_df = assess_hosts(
        checked_df.select("host", has_failures.alias("failed")),
        rules.max_host_failure_rate,
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return checked_df.join(prepare_lookup_side(host_status_df), "host", "left").select(
        "row",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~has_failures & ~is_blocked).alias("kept"),
        *("n_lines", "failed_rules", "host", "host_failure_rate"),
        is_blocked.alias("host_blocked"),
    )


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens, ngram_size),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by any n-gram of `ngram_size` words that occurs more than once."""

    def count_covered_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("wording"), start.alias("start")),
        )
        starts = let(sort_array(indexed_ngrams), _find_repeat_starts)
        # Most texts have no repeated n-grams and can skip the sort.
        has_repeats = F.size(array_distinct(ngrams)) < F.size(ngrams)
        return when(
            has_repeats,
            let(
                starts,
                lambda sorted_starts: _interval_union_length(sorted_starts, ngram_size),
            ),
        ).otherwise(0)

    ngram_starts = sequence(lit(1), F.size(tokens) - ngram_size + 1)
    all_ngrams = transform(
        ngram_starts, lambda start: array_join(F.slice(tokens, start, ngram_size), " ")
    )
    return when(
        F.size(tokens) > ngram_size, let(all_ngrams, count_covered_words)
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["wording"].isin(
            get(ordered, index - 1)["wording"], get(ordered, index + 1)["wording"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _interval_union_length(starts: Column, width: int) -> Column:
    increments = transform(
        starts, lambda start, index: least(start - get(starts, index - 1), lit(width))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
