"""Data quality checks for document values that reports would silently treat as null or empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    from_json,
    get,
    isnull,
    lit,
    try_variant_get,
    when,
)

from tillbook.functions.json_values import UNLIMITED_JSON_OPTIONS, is_unreadable_number
from tillbook.functions.pricing import raw_presentment_amount


def _any_match(array: Column, predicate: Callable[[Column], Column]) -> Column:
    return coalesce(exists(array, predicate), lit(False))


def _is_invalid_amount(money_set: Column) -> Column:
    return is_unreadable_number(raw_presentment_amount(money_set))


def has_unreadable_number(
    subtotal: Column,
    tax: Column,
    tax_lines: Column,
    shipping_lines: Column,
    refunds: Column,
) -> Column:
    """Check whether any numeric field used by the monthly report is present but cannot be parsed."""

    def is_invalid_shipping_line(line: Column) -> Column:
        has_invalid_allocation = _any_match(
            line["discount_allocations"]["amount_set"], _is_invalid_amount
        )
        return (
            _is_invalid_amount(line["price_set"])
            | _is_invalid_amount(line["discounted_price_set"])
            | has_invalid_allocation
        )

    def is_invalid_refund(refund: Column) -> Column:
        has_invalid_transaction = _any_match(
            refund["transactions"]["amount"], is_unreadable_number
        )
        return has_invalid_transaction | _any_match(
            refund["refund_line_items"]["total_tax_set"], _is_invalid_amount
        )

    return (
        _is_invalid_amount(subtotal)
        | _is_invalid_amount(tax)
        | is_unreadable_number(get(tax_lines, 0)["rate"])
        | _any_match(shipping_lines, is_invalid_shipping_line)
        | _any_match(refunds, is_invalid_refund)
    )


def as_written_if_lists_lack(
    text: Column, tax_lines: Column, shipping_lines: Column, refunds: Column
) -> Column:
    """Reparse the array fields as variants if any parsed as null, to distinguish type mismatches from missing fields."""
    has_null_top_level_array = (
        tax_lines.isNull() | shipping_lines.isNull() | refunds.isNull()
    )
    has_null_nested_array = _any_nested_match(shipping_lines, refunds, isnull)
    variant_schema = (
        "struct<tax_lines: variant, shipping_lines: variant, refunds: variant>"
    )
    return when(
        has_null_top_level_array | has_null_nested_array,
        from_json(text, variant_schema, UNLIMITED_JSON_OPTIONS),
    )


def has_wrong_list(as_written: Column) -> Column:
    """Check whether `tax_lines`, `shipping_lines` or `refunds` is present but not an array."""

    def has_non_array_field(fields: Column) -> Column:
        return _any_match(
            F.array(fields["tax_lines"], fields["shipping_lines"], fields["refunds"]),
            _is_non_array,
        )

    # Reference `as_written` only once, because Catalyst inlines the JSON parse for each reference in a filter.
    return _any_match(F.array(as_written), has_non_array_field)


def has_wrong_inner_list(as_written: Column) -> Column:
    """Check whether a shipping line or refund has a non-array value where an array is expected."""
    shipping_lines, refunds = (
        try_variant_get(as_written[key], "$", "array<map<string, variant>>")
        for key in ("shipping_lines", "refunds")
    )
    return _any_nested_match(shipping_lines, refunds, _is_non_array)


def _any_nested_match(
    shipping_lines: Column, refunds: Column, predicate: Callable[[Column], Column]
) -> Column:
    has_refund_match = _any_match(
        refunds,
        lambda refund: predicate(refund["transactions"])
        | predicate(refund["refund_line_items"]),
    )
    return has_refund_match | _any_match(
        shipping_lines, lambda line: predicate(line["discount_allocations"])
    )


def _is_non_array(value: Column) -> Column:
    """Check whether a variant is present but not an array. JSON null counts as a non-array value."""
    return value.isNotNull() & try_variant_get(value, "$", "array<struct<>>").isNull()
