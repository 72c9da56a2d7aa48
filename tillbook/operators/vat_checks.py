"""Validate orders against the VAT table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillbook.functions.money import safe_divide, total
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import (
    BOOKING_FIELDS,
    MONTH,
    book_per_document,
    sum_shown_amounts,
)
from tillbook.operators.vat_ranges import (
    RANGE_COLUMNS,
    join_matching_ranges,
    with_vat_range,
)
from tillbook.operators.vat_rates import RATE_KEY
from tillbook.operators.versions import current_orders
from tillbook.policy import NO_POSTCODE
from tillbook.sources.documents import parse_orders

_COUNTRY = "shipping_country_code"
DESTINATION_KEY = (_COUNTRY, "postcode_number")


def lookup_document_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Look up the postcode range and standard rate, if any, for each stored document's destination."""
    address_cols = [_COUNTRY, "shipping_zip", "postcode_number"]
    return with_vat_range(parse_orders(documents, *address_cols), rates).select(
        "order_id", *address_cols, *RANGE_COLUMNS
    )


def _count_documents_per_destination(documents: DataFrame) -> DataFrame:
    usable_orders = parse_orders(documents, "usable", *DESTINATION_KEY).filter("usable")
    return usable_orders.groupBy(*DESTINATION_KEY).agg(count("*").alias("documents"))


def count_documents_per_range(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each rate with the number of stored documents whose destination is in its postcode range."""
    matched = join_matching_ranges(
        _count_documents_per_destination(documents), "postcode_number", rates
    )
    counts = matched.groupBy(*RATE_KEY).agg(F.sum("documents").alias("documents"))
    return rates.join(counts, RATE_KEY, "left").fillna({"documents": 0})


def compute_rate_coverage(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Count documents and postcodes per country and rate lookup outcome, including failure reasons."""
    destinations = _count_documents_per_destination(documents)
    with_lookup_key = destinations.withColumn(
        "looked_up", coalesce("postcode_number", lit(NO_POSTCODE))
    )
    postcode = col("postcode_number")
    range_count = col("ranges")
    outcome = (
        when(col(_COUNTRY).isNull(), "no_country")
        .when(range_count.isNull(), "country_not_listed")
        .when(postcode.isNull(), "postcode_too_long")
        .when(range_count == 0, "no_range")
        .when(range_count > 1, "several_ranges")
        .when(postcode == NO_POSTCODE, "no_postcode")
        .otherwise("one_range")
    )
    return (
        with_vat_range(with_lookup_key, rates, "looked_up")
        .groupBy(_COUNTRY, outcome.alias("outcome"))
        .agg(F.sum("documents").alias("documents"), count(postcode).alias("postcodes"))
    )


def find_rate_mismatches(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return parsed orders (batch or streaming) whose `charged_rate` differs from their range's `table_rate`."""
    column_mapping = {"tax_rate": "charged_rate", "standard_rate": "table_rate"}
    return (
        with_vat_range(orders, rates)
        .withColumnsRenamed(column_mapping)
        .filter("charged_rate != table_rate")
    )


def find_mischarged_orders(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Return current orders that were untaxed, undertaxed or overtaxed for their destination."""
    fields = ["order_month", *DESTINATION_KEY, "payment_currency", "gross", "tax"]
    charged_rate = col("charged_rate")
    finding = (
        when(charged_rate == 0, "untaxed")
        .when(charged_rate < col("table_rate"), "too_low")
        .otherwise("too_high")
    )
    mismatches = find_rate_mismatches(
        current_orders(documents, *fields, "tax_rate"), rates
    )
    return mismatches.select(
        "order_id", *fields, "charged_rate", "table_rate", finding.alias("finding")
    )


def tax_due_by_range(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare the tax charged with the tax included in gross at the table's rate, per month and range."""
    orders = current_orders(
        documents, "order_month", *DESTINATION_KEY, "payment_currency", "gross", "tax"
    )
    with_rates = with_vat_range(orders, rates).dropna(
        subset=["order_month", "gross", "standard_rate"]
    )
    totals = with_rates.groupBy(
        "order_month", *RATE_KEY, "payment_currency", "standard_rate"
    ).agg(
        count("*").alias("orders"),
        total("gross").alias("gross"),
        total("tax").alias("charged_tax"),
    )
    return totals.withColumn("due_tax", _tax_included_in_gross())


def booked_amounts_by_range(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum the corrected report amounts per month and range, and compute the tax due on gross after refunds.

    Unmatched destinations are kept with null range bounds, so the totals reconcile with the report.
    """
    orders = with_vat_range(
        current_orders(documents, *BOOKING_FIELDS, *DESTINATION_KEY), rates
    )
    grouped = book_per_document(orders, ReportMode.CORRECTED).groupBy(
        MONTH, *RATE_KEY, "payment_currency", "standard_rate"
    )
    row_counts = (
        count_if(col("row_kind") == kind).alias(f"{kind}_rows")
        for kind in ("order", "refund")
    )
    return grouped.agg(
        *row_counts, *sum_shown_amounts("gross", "tax", "net")
    ).withColumn("due_tax", _tax_included_in_gross())


def _tax_included_in_gross() -> Column:
    rate = col("standard_rate")
    return safe_divide(col("gross").cast("double") * rate, 1 + rate)


def compute_rate_change_impact(
    documents: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Compute the count and total gross of current orders whose rate would change under `new_rates`."""
    orders = current_orders(documents, *DESTINATION_KEY, "payment_currency", "gross")
    for rate_col, rates in {"old_rate": old_rates, "new_rate": new_rates}.items():
        orders = with_vat_range(orders, rates).select(
            *orders.columns, col("standard_rate").alias(rate_col)
        )
    affected_orders = orders.filter(~col("old_rate").eqNullSafe(col("new_rate")))
    return affected_orders.groupBy(
        _COUNTRY, "payment_currency", "old_rate", "new_rate"
    ).agg(count("*").alias("orders"), total("gross").alias("gross"))
