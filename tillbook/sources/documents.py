"""Parse JSON order documents into typed columns.

`parse_orders(df, "order_month", "gross")` parses `raw_json` once and extracts only the keys that the
requested fields need. Parsing is the main cost of most jobs, and Catalyst can't prune the schema itself.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    transform,
    try_variant_get,
    when,
)

from tillbook.functions import defects, json_values, pricing
from tillbook.functions.labels import escape_line_breaks
from tillbook.functions.periods import month_of
from tillbook.functions.postcodes import postcode_number
from tillbook.functions.refunds import refund_times, typed_refunds
from tillbook.policy import SALES_TAX_COUNTRY

# Numbers are declared as variants: they arrive as JSON numbers or strings and must not lose precision.
_MONEY_SET_SCHEMA = "struct<presentment_money: struct<amount: variant>>"
_DUAL_CURRENCY_SCHEMA = """struct<
    presentment_money: struct<amount: variant>, shop_money: struct<amount: variant, currency_code: string>>"""

DOCUMENT_SCHEMA = {
    "id": "string",
    "name": "string",
    "created_at": "string",
    "currency": "string",
    "presentment_currency": "string",
    "tags": "string",
    "note": "string",
    "source_name": "string",
    "replaces_order_id": "string",
    "order": "struct<note: string>",
    "payment_gateway_names": "variant",
    "shipping_address": "struct<country_code: string, province_code: string, zip: string>",
    "subtotal_price_set": _MONEY_SET_SCHEMA,
    "total_tax_set": _MONEY_SET_SCHEMA,
    "line_items": "array<struct<sku: string, quantity: variant, price: variant>>",
    "tax_lines": f"array<struct<rate: variant, price_set: {_MONEY_SET_SCHEMA}>>",
    "shipping_lines": f"""array<struct<
        title: string,
        price_set: {_MONEY_SET_SCHEMA},
        discounted_price_set: {_MONEY_SET_SCHEMA},
        discount_allocations: array<struct<amount_set: {_MONEY_SET_SCHEMA}>>>>""",
    "refunds": f"""array<struct<
        id: string,
        created_at: string,
        transactions: array<struct<
            id: string, kind: string, status: string, amount: variant, currency: string>>,
        refund_line_items: array<struct<total_tax_set: {_MONEY_SET_SCHEMA}>>>>""",
}


class Field:
    """A derived column, computed by applying a function to the named inputs.

    An input is another field, `raw_json`, or `raw.KEY` for a document key parsed as its declared type.
    A field that needs additional nested data overrides that key's schema through `wider`.
    """

    def __init__(
        self,
        compute: Callable[..., Column],
        *inputs: str,
        wider: Mapping[str, str] | None = None,
    ):
        self.compute = compute
        self.inputs = inputs
        self.wider = wider or {}


def _identity(value: Column) -> Column:
    return value


def _size_or_zero(entries: Column) -> Column:
    return coalesce(array_size(entries), lit(0))


def _state_code(address: Column) -> Column:
    return when(address["country_code"] == SALES_TAX_COUNTRY, address["province_code"])


_ARRAY_INPUTS = ("raw.tax_lines", "raw.shipping_lines", "raw.refunds")

FIELDS = {
    "usable": Field(isnotnull, "raw"),
    "document_id": Field(_identity, "raw.id"),
    "order_name": Field(_identity, "raw.name"),
    "source_name": Field(_identity, "raw.source_name"),
    "replaces_order_id": Field(_identity, "raw.replaces_order_id"),
    "tags": Field(_identity, "raw.tags"),
    "order_note": Field(
        lambda *notes: escape_line_breaks(coalesce(*notes)),
        "raw.note",
        "raw.order.note",
    ),
    # Order time
    "order_at": Field(json_values.wall_clock, "raw.created_at"),
    "order_month": Field(month_of, "order_at"),
    "utc_offset": Field(json_values.offset_minutes, "raw.created_at"),
    # Shipping destination
    "shipping_country_code": Field(_identity, "raw.shipping_address.country_code"),
    "shipping_state_code": Field(_state_code, "raw.shipping_address"),
    "shipping_zip": Field(_identity, "raw.shipping_address.zip"),
    "postcode_number": Field(postcode_number, "shipping_zip"),
    # Payment
    "payment_currency": Field(coalesce, "raw.presentment_currency", "raw.currency"),
    "first_gateway": Field(
        lambda names: try_variant_get(names, "$[0]", "string"),
        "raw.payment_gateway_names",
    ),
    "payment_gateway_names": Field(
        json_values.compact_json, "raw.payment_gateway_names"
    ),
    # Quantities and amounts
    "line_count": Field(_size_or_zero, "raw.line_items"),
    "units": Field(pricing.units, "raw.line_items"),
    "products": Field(pricing.products, "raw.line_items"),
    "shipping_lines": Field(pricing.shipping_lines, "raw.shipping_lines"),
    "tax_lines": Field(pricing.tax_lines, "raw.tax_lines"),
    "tax_rate": Field(pricing.first_rate, "raw.tax_lines"),
    "subtotal": Field(pricing.amount, "raw.subtotal_price_set"),
    "shop_subtotal": Field(
        pricing.shop_side,
        "raw.subtotal_price_set",
        wider={"subtotal_price_set": _DUAL_CURRENCY_SCHEMA},
    ),
    "shipping": Field(pricing.shipping, "raw.shipping_lines"),
    "tax": Field(pricing.amount, "raw.total_tax_set"),
    "gross": Field(
        pricing.gross, "subtotal", "shipping", "tax", "shipping_country_code"
    ),
    "net": Field(pricing.net, "gross", "tax"),
    # Refunds
    "refunds": Field(typed_refunds, "raw.refunds", "payment_currency"),
    "refund_times": Field(refund_times, "raw.refunds"),
    "refund_months": Field(
        lambda timestamps: transform(timestamps, month_of), "refund_times"
    ),
    "refund_ids": Field(_identity, "raw.refunds.id"),
    "refund_count": Field(_size_or_zero, "raw.refunds"),
    # Data quality checks
    "unreadable_number": Field(
        defects.has_unreadable_number,
        "raw.subtotal_price_set",
        "raw.total_tax_set",
        *_ARRAY_INPUTS,
    ),
    "_usable_text": Field(
        lambda parsed, raw_json: when(parsed.isNotNull(), raw_json), "raw", "raw_json"
    ),
    "_lists_as_written": Field(
        defects.as_written_if_lists_lack, "_usable_text", *_ARRAY_INPUTS
    ),
    "not_a_list": Field(defects.has_wrong_list, "_lists_as_written"),
    "inner_not_a_list": Field(defects.has_wrong_inner_list, "_lists_as_written"),
    "undated_refund": Field(
        lambda timestamps: exists(timestamps, isnull), "refund_times"
    ),
}
TYPED_FIELDS = tuple(name for name in FIELDS if not name.startswith("_"))


def parse_orders(df: DataFrame, *fields: str) -> DataFrame:
    """Parse `raw_json` and add the requested `TYPED_FIELDS`, unless they are all present already.

    Never drops rows or raises on invalid values. Input that isn't exactly one JSON object has
    `usable` set to false and is treated as an empty document.
    """
    if set(fields) <= set(df.columns):
        return df
    required = _resolve_dependencies(fields)
    json_keys = [name.split(".")[1] for name in required if name.startswith("raw.")]
    schema = {key: DOCUMENT_SCHEMA[key] for key in json_keys}
    for name in FIELDS.keys() & required:
        schema |= FIELDS[name].wider
    parsed_df = df.withColumn("raw", _parse_document(tuple(schema.items())))
    # Add fields in dependency order so that each is computed once, however many others depend on it.
    for _, names in groupby(
        sorted((name for name in FIELDS if name in required), key=_dependency_depth),
        _dependency_depth,
    ):
        parsed_df = parsed_df.withColumns({name: _build_column(name) for name in names})
    return parsed_df.select(*dict.fromkeys([*df.columns, *fields]))


def apply_preselection(df: DataFrame, predicate: Column | None) -> DataFrame:
    """Filter raw documents by a `preselection` predicate. Parsed rows without `raw_json` are not filtered."""
    return (
        df.filter(predicate)
        if predicate is not None and "raw_json" in df.columns
        else df
    )


def _resolve_dependencies(names: Sequence[str]) -> list[str]:
    """Return the given names and their transitive dependencies."""
    inputs = [
        dependency
        for name in names
        if name in FIELDS
        for dependency in FIELDS[name].inputs
    ]
    return [*names, *_resolve_dependencies(inputs)] if inputs else list(names)


def _dependency_depth(name: str) -> int:
    return 1 + max(map(_dependency_depth, FIELDS[name].inputs)) if name in FIELDS else 0


@cache
def _parse_document(schema: tuple[tuple[str, str], ...]) -> Column:
    return json_values.parse_json_object(col("raw_json"), dict(schema))


@cache
def _build_column(name: str) -> Column:
    field = FIELDS[name]
    return field.compute(*map(col, field.inputs))
