"""Exact decimal arithmetic for money. A scale of 6 fits rates such as 0.08875 and three-decimal currencies."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    transform,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,6)"


def zero() -> Column:
    """Return a zero literal of type `MONEY_TYPE`."""
    return expr(f"cast(0 as {MONEY_TYPE})")


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, zero())


def floor_at_zero(amount: Column) -> Column:
    """Replace a negative or null amount with 0."""
    return greatest(amount, zero())


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts across rows matching `where`, returning 0 if there are none."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce_to_zero(F.sum(amount))


def array_sum(array: Column, get_amount: Callable[[Column], Column]) -> Column:
    """Sum the non-null amounts in an array column, returning null if there are none."""
    amounts = array_compact(transform(array, get_amount))
    return aggregate(
        amounts,
        lit(None).cast(MONEY_TYPE),
        lambda acc, amount: coalesce_to_zero(acc) + amount,
    )


def array_sum_or_zero(array: Column, get_amount: Callable[[Column], Column]) -> Column:
    """Sum the non-null amounts in an array column, returning 0 for an empty or null array."""
    return coalesce_to_zero(
        aggregate(
            array, zero(), lambda acc, entry: acc + coalesce_to_zero(get_amount(entry))
        )
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
