"""Prefilters on raw JSON that skip irrelevant documents at a tenth of the cost of parsing.

Prefilters allow false positives but never false negatives. Ambiguous input, such as an escaped key or
an unparseable timestamp, passes through, so the exact predicate must still be applied after parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions.json_values import TIME_PATTERN
from tillbook.functions.periods import checked_month

_ESCAPED_KEY_CHARACTER = r"\\u00[567]"


def may_match_months(months: Sequence[str]) -> Column:
    """Return false if the document has `created_at` timestamps and all are well-formed and outside `months`."""
    months_pattern = "|".join(
        f"{month[:4]}-{month[4:]}" for month in map(checked_month, months)
    )
    has_created_at = coalesce(col("raw_json").contains('"created_at"'), lit(False))
    return ~has_created_at | _may_have_other_value(
        "created_at", other_than=f'"(?!{months_pattern}){TIME_PATTERN}"'
    )


def may_be_near_month_end() -> Column:
    """Return false if every `created_at` falls on days 2-27, where no UTC offset can cross a month boundary."""
    return _may_have_other_value(
        "created_at", other_than=r'"\d{4}-\d\d-(?:0[2-9]|1\d|2[0-7])'
    )


def may_have_refunds() -> Column:
    """Return false if the `refunds` array is missing or empty."""
    return _may_have_other_value("refunds", other_than=r"\[\s*\]")


def _may_have_other_value(key: str, other_than: str) -> Column:
    """Check whether `key`, at any depth, may have a value that does not start with the `other_than` pattern."""
    raw_json = col("raw_json")
    return raw_json.rlike(rf'"{key}"\s*:\s*+(?!{other_than})') | raw_json.rlike(
        _ESCAPED_KEY_CHARACTER
    )
