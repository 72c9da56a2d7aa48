"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column is not enough: the optimizer may inline it into a lambda, which then re-evaluates it
    for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo `num_folds` equals `fold`. Null IDs belong to no fold."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)
