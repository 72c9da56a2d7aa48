"""Channel flags, market labels and other text columns used in reports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    split,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillbook import policy


def flag_name(word: str) -> str:
    """Return the flag column name for a channel keyword."""
    return re.sub(r"\W", "_", f"is_{word.lower()}_tag")


FLAGS = tuple(flag_name(word) for word in policy.CHANNEL_WORDS)


def contains_keyword(tags: Column, word: str) -> Column:
    """Check whether the tags contain `word` as a case-insensitive substring. Return false for null tags."""
    return coalesce(lower(tags).contains(word.lower()), lit(False))


def channel_flags(
    tags: Column, keywords: Sequence[str] = policy.CHANNEL_WORDS
) -> list[Column]:
    """Return one 0/1 column per channel, set to 1 if the tags contain its keyword."""
    return [
        contains_keyword(tags, word).cast("int").alias(flag_name(word))
        for word in keywords
    ]


def first_channel(tags: Column, keywords: Sequence[str]) -> Column:
    """Return the first of `keywords` found in the tags, or `other` if none match."""
    return coalesce(
        *(when(contains_keyword(tags, word), word) for word in keywords), lit("other")
    )


def is_reportable_sale(excluded_channel: str = policy.EXCLUDED_CHANNEL) -> Column:
    """Check whether a report row should be included in summaries and tax returns."""
    return col(flag_name(excluded_channel)) == 0


def market_label(
    country: Column, main_markets: Sequence[str] = policy.MAIN_MARKETS
) -> Column:
    """Return the country if it is a main market or null, otherwise the `OTHER_MARKETS` label."""
    return when(country.isNull() | country.isin(*main_markets), country).otherwise(
        policy.OTHER_MARKETS
    )


def escape_line_breaks(text: Column) -> Column:
    """Replace each run of line breaks with a literal backslash followed by `n`."""
    return regexp_replace(text, r"[\r\n]+", r"\\n")


def parse_tags(tags: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, lowercase tags, dropping empty ones."""
    normalized_tags = transform(split(tags, ","), lambda tag: lower(trim(tag)))
    return array_remove(array_distinct(normalized_tags), "")


def parse_gateways(json_text: Column) -> Column:
    """Return the distinct strings in a JSON array, or an empty array unless the input is exactly one valid array."""
    sentinel = xxhash64(json_text)
    # The parser ignores trailing content, so require a sentinel immediately after the first value.
    wrapped = try_parse_json(
        concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_strings(wrapper: Column) -> Column:
        is_valid = try_variant_get(wrapper, "$[1]", "bigint") == sentinel
        entries = when(is_valid, try_variant_get(wrapper, "$[0]", "array<variant>"))
        names = F.filter(entries, lambda entry: schema_of_variant(entry) == "STRING")
        return coalesce(names.cast("array<string>"), array())

    return array_distinct(flatten(transform(array(wrapped), extract_strings)))
