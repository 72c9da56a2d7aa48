"""Builders for synthetic order documents and input tables."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.functions.labels import FLAGS
from tillbook.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_hour(hours):
    """Return the timestamp the given number of hours after 2025-11-01 00:00 UTC."""
    return datetime(2025, 11, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_money_set(amount):
    return {"shop_money": {"amount": "999.99"}, "presentment_money": {"amount": amount}}


def shipping_line(price=None, discounted_price=None, allocations=(), title="Standard"):
    return {
        "title": title,
        "price_set": make_money_set(price),
        "discounted_price_set": make_money_set(discounted_price),
        "discount_allocations": [
            {"amount_set": make_money_set(amount)} for amount in allocations
        ],
    }


def payment(transaction_id, amount, currency="EUR", kind="refund", status="success"):
    return {
        "id": transaction_id,
        "amount": amount,
        "currency": currency,
        "kind": kind,
        "status": status,
    }


def refund(refund_id, at, *payments, taxes=()):
    return {
        "id": refund_id,
        "created_at": at,
        "transactions": list(payments),
        "refund_line_items": [
            {"quantity": 1, "total_tax_set": make_money_set(tax)} for tax in taxes
        ],
    }


def make_order(
    at="2025-09-10T10:00:00+02:00",
    subtotal="100.00",
    tax="21.00",
    country="ES",
    state="M",
    postcode="28001",
    rates=(0.21,),
    **overrides,
):
    """Build an order document as a dictionary."""
    return {
        "created_at": at,
        "presentment_currency": "EUR",
        "shipping_address": {
            "country_code": country,
            "province_code": state,
            "zip": postcode,
        },
        "subtotal_price_set": make_money_set(subtotal),
        "total_tax_set": make_money_set(tax),
        "tax_lines": [
            {"rate": rate, "price_set": make_money_set(tax)} for rate in rates
        ],
        **overrides,
    }


def to_json_text(document):
    return json.dumps(document) if isinstance(document, dict) else document


def stored(order_id, document, loaded=0, customer_id=None):
    """Build a `json_orders` row."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "loaded_at": timestamp_at_hour(loaded),
        "raw_json": to_json_text(document),
    }


def event(
    event_id,
    order_id,
    updated_hour,
    document=None,
    change_type=None,
    received_hour=None,
):
    """Build an `order_updates` row. Defaults to an upsert if a document is given, otherwise a delete."""
    return {
        "event_id": event_id,
        "order_id": order_id,
        "change_type": change_type or ("delete" if document is None else "upsert"),
        "updated_at": timestamp_at_hour(updated_hour),
        "received_at": timestamp_at_hour(
            updated_hour if received_hour is None else received_hour
        ),
        "raw_json": to_json_text(document),
    }


def rate(
    country,
    zip_start,
    zip_end,
    standard_rate,
    updated_date=date(2025, 1, 1),
    change_id=None,
):
    """Build a `vat_rates` row, or a `vat_rate_changes` row if `change_id` is given."""
    return {
        "change_id": change_id,
        "shipping_country_code": country,
        "zip_ini": zip_start,
        "zip_fin": zip_end,
        "standard_rate": standard_rate and Decimal(standard_rate),
        "updated_date": updated_date,
    }


def report_row(
    order_id, month="202501", country="ES", gross=10, tax=1, day=15, **overrides
):
    """Build a `closed_reports` order row."""
    gross, tax = Decimal(gross), Decimal(tax)
    return {
        "order_id": order_id,
        "order_month_yyyymm": month,
        "order_date": f"{day:02d}/{month[4:]}/{month[:4]}",
        "shipping_country_code": country,
        "payment_currency": "EUR",
        "tax_rate": Decimal("0.21"),
        "shipping_presentment_original": Decimal(0),
        "gross_presentment_original": gross,
        "shown_gross_presentment": gross,
        "shown_tax_presentment": tax,
        "shown_net_presentment": gross - tax,
        **dict.fromkeys(FLAGS, 0),
        **overrides,
    }


def make_arrow_table(name, rows):
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = pa.schema(
        (
            column,
            _ARROW_TYPES.get(dtype)
            or pa.decimal128(*map(int, re.findall(r"\d+", dtype))),
        )
        for column, dtype in SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents_df(spark, *orders):
    """Build a `json_orders` DataFrame from dictionaries or raw JSON strings, with order ids starting at 1."""
    return table(
        spark,
        "json_orders",
        (stored(order_id, document) for order_id, document in enumerate(orders, 1)),
    )


def write_tables(folder, **rows_by_table):
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)
