"""Strict parsing of JSON strings and the numbers and timestamps in them. Unparseable values become null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillbook.functions.money import MONEY_TYPE

_PLAIN_NUMBER = r"^-?0*[0-9]{1,12}(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-(?!02-3|(?:04|06|09|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_LOCAL_DATETIME_PATTERN = (
    _DATE_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_UTC_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
TIME_PATTERN = f"({_LOCAL_DATETIME_PATTERN})(?:{_UTC_OFFSET_PATTERN})?"

# The parser's default limits would reject valid documents.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json_object(text: Column, schema: Mapping[str, str]) -> Column:
    """Parse the `schema` fields from a string, or return null unless it is exactly one JSON object.

    A field with a type mismatch becomes null without affecting the others. The result is a generator
    expression, which prevents Catalyst from inlining the parse into every downstream filter.

    `from_json` is Spark's fastest parser because it skips unused keys, but it needs two workarounds:

    * It stops after the first value and would accept `{...} junk`. The input is therefore wrapped in an
      array whose second element must be a sentinel: the input's own hash, which the input cannot forge.
    * It flags both type mismatches and syntax errors as corrupt records. The few flagged records are
      reparsed under a skipped key, which validates only their syntax. Their values come from a variant,
      whose casts preserve more data around a mismatch, unless they exceed the variant nesting limit.
    """
    sentinel = xxhash64(text).cast("string")
    fields = ", ".join(
        f"`{key}`: {data_type}"
        for key, data_type in {**schema, "end mark": "string"}.items()
    )
    entries_type = f"array<struct<{fields}>>"
    attempt_type = f"struct<entries: {entries_type}, malformed: string>"

    def wrap_json(key: Column) -> Column:
        return concat(
            lit('{"'),
            key,
            lit('":['),
            text,
            lit(',{"end mark":"'),
            sentinel,
            lit('"}]}'),
        )

    def parse_until_valid(attempts: Column, key: Column) -> Column:
        is_valid = (size(attempts) > 0) & get(attempts, 0)["malformed"].isNull()
        with_next_attempt = array_append(
            attempts, from_json(wrap_json(key), attempt_type, _STRICT_JSON_OPTIONS)
        )
        return when(is_valid, attempts).otherwise(with_next_attempt)

    def extract_entries(attempts: Column) -> Column:
        first_entries = attempts[0]["entries"]
        variant_entries = try_variant_get(
            try_parse_json(wrap_json(lit("entries"))), "$.entries", entries_type
        )
        return when(size(attempts) == 1, first_entries).when(
            attempts[1]["malformed"].isNull(), coalesce(variant_entries, first_entries)
        )

    def unwrap_object(entries: Column) -> Column:
        return when(get(entries, 1)["end mark"] == sentinel, get(entries, 0))

    attempts = aggregate(
        lit(["entries", "skipped"]),
        array().cast(f"array<{attempt_type}>"),
        parse_until_valid,
    )
    return explode_outer(
        transform(transform(array(attempts), extract_entries), unwrap_object)
    )


def number(value: Column) -> Column:
    """Parse a variant holding a JSON number or plain decimal string below 10^12, rounding to 6 decimal places."""
    decimal_string = regexp_extract(
        try_variant_get(value, "$", "string"), _PLAIN_NUMBER, 0
    )
    has_exponent = schema_of_variant(value) == "DOUBLE"
    return coalesce(
        decimal_string.try_cast(MONEY_TYPE),
        when(has_exponent, try_variant_get(value, "$", "decimal(18,6)")),
    )


def is_unreadable_number(value: Column) -> Column:
    """Check whether a variant holds a non-null value that `number` cannot parse."""
    return value.isNotNull() & ~is_variant_null(value) & number(value).isNull()


def compact_json(value: Column) -> Column:
    """Serialize a variant as compact JSON, returning SQL null for JSON null."""
    return when(~is_variant_null(value), to_json(value))


def wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as shop-local time. The UTC offset is validated and dropped, not applied."""
    return regexp_extract(text, rf"^{TIME_PATTERN}\z", 1).try_cast("timestamp_ntz")


def offset_minutes(text: Column) -> Column:
    """Return the UTC offset in minutes of a timestamp accepted by `wall_clock`, or 0 if it has none."""
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    return when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
