"""Build the rows of the monthly report.

An order row books an order in its order month, net of same-month refunds and floored at zero. A refund
row books a refund from any other month in its refund month, with negative amounts. The month is a column,
so a single pass over the documents can build any number of months.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    col,
    concat,
    count,
    exists,
    explode,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from tillbook.functions.labels import channel_flags, is_reportable_sale
from tillbook.functions.money import MONEY_TYPE, floor_at_zero, total, zero
from tillbook.functions.periods import format_report_date, month_of
from tillbook.functions.preselection import may_match_months
from tillbook.functions.refunds import deduplicate_refunds
from tillbook.operators import netting, versions
from tillbook.operators.netting import ReportMode
from tillbook.operators.sizes import prepare_lookup_side, prefilter_for_join
from tillbook.policy import CHANNEL_WORDS
from tillbook.sources.documents import parse_orders
from tillbook.sources.tables import SCHEMAS
from tillbook.sources.workspace import materialize

MONTH = "order_month_yyyymm"
GROSS = "shown_gross_presentment"
TAX = "shown_tax_presentment"
NET = "shown_net_presentment"
REPORT_TYPES = {
    name: MONEY_TYPE if "decimal" in dtype else dtype
    for name, dtype in SCHEMAS["closed_reports"].items()
}

# The sort order finance uses for a monthly report. Dates are strings, so they sort by day of month first.
REPORT_SORT_COLUMNS = ("order_date", "same_month_refund_date", "order_id")

# The parsed fields needed to compute booked amounts, and the full set needed to build report rows.
BOOKING_FIELDS = ("order_month", "payment_currency", "gross", "tax", "refunds")
REPORT_FIELDS = (
    *BOOKING_FIELDS,
    "order_name",
    "order_at",
    "shipping_country_code",
    "shipping_state_code",
    "tax_rate",
    "subtotal",
    "shipping",
    "net",
    "tags",
    "payment_gateway_names",
    "order_note",
)
_ORIGINAL_AMOUNTS = ("subtotal", "shipping", "tax", "gross", "net")


def is_order_row() -> Column:
    """Return whether a stored report row is an order row. Refund rows have no shipping amount."""
    return col("shipping_presentment_original").isNotNull()


def row_kind() -> Column:
    """Classify a stored report row as `order` or `refund`."""
    return when(is_order_row(), "order").otherwise("refund").alias("row_kind")


def sum_shown_amounts(*names: str) -> list[Column]:
    """Return sum expressions for the shown `gross`, `tax` or `net` amounts, aliased to those names."""
    return [total(f"shown_{name}_presentment").alias(name) for name in names]


def booking_months() -> Column:
    """Return the months in which a parsed order has report rows. Requires `refund_months`."""
    months = array_compact(array_union(array("order_month"), "refund_months"))
    return when(col("order_month").isNotNull(), months)


def is_booked_in(months: Sequence[str]) -> Column:
    """Return whether a parsed order or any of its refunds is dated in `months`. Requires `refund_months`."""
    return exists(
        array_append("refund_months", col("order_month")),
        lambda month: month.isin(*months),
    )


def has_unknown_booking_month() -> Column:
    """Return whether a parsed order has an invalid timestamp or list, and so could belong to any month."""
    return col("order_month").isNull() | col("undated_refund") | col("not_a_list")


def find_unbookable(orders: DataFrame) -> DataFrame:
    """Return parsed orders and refunds excluded from all reports due to a missing month, with the `reason`."""
    is_undated_order = col("order_month").isNull()
    exploded = orders.select(
        "*", explode(concat(array(lit(None)), "refunds")).alias("refund")
    )
    is_refund = col("refund").isNotNull()
    reason = (
        when(is_refund & col("refund.refund_at").isNull(), "undated_refund")
        .when(is_refund & is_undated_order, "refund_of_undated_order")
        .when(~col("usable"), "unusable")
        .when(is_undated_order, "undated_order")
    )
    classified = exploded.select(
        "order_id",
        "loaded_at",
        "refund.refund_id",
        "refund.paid",
        reason.alias("reason"),
    )
    return classified.filter("reason is not null")


def book_pooled(orders: DataFrame) -> DataFrame:
    """Build standard-mode entries from parsed orders that may contain duplicates. Scans `orders` twice.

    Every copy of an order is booked and netted against the combined refunds of all its copies.
    """
    join_keys = ["order_id", "order_month"]
    refund_cols = [
        "refund_groups",
        "paying_transactions",
        "paid",
        "refund_tax",
        "has_named_payment",
        "last_paid_at",
    ]
    refunded_orders = orders.filter(size(netting.same_month_refunds()) > 0)
    refund_totals = prepare_lookup_side(
        netting.pooled_refund_totals(refunded_orders).select(*join_keys, *refund_cols)
    )
    return _build_entries(
        orders.join(refund_totals, join_keys, "left"), ReportMode.STANDARD
    )


def book_per_document(
    orders: DataFrame, mode: ReportMode = ReportMode.STANDARD
) -> DataFrame:
    """Build entries for each parsed order independently, e.g. for current documents. Requires no shuffle."""
    if mode == ReportMode.CORRECTED:
        orders = orders.withColumn("refunds", deduplicate_refunds(col("refunds")))
    return _build_entries(netting.with_document_refund_totals(orders), mode)


def _build_entries(orders: DataFrame, mode: ReportMode) -> DataFrame:
    """Build one entry per report row, with the order's columns, `row_kind`, `refund`, month and shown amounts."""
    other_month_refunds = F.filter(
        "refunds", lambda refund: refund["refund_month"] != col("order_month")
    )
    entries = orders.filter("order_month is not null").select(
        "*",
        netting.netted_amount(mode).alias("netted_amount"),
        floor_at_zero(col("tax") - netting.netted_tax(mode)).alias("tax_left"),
        explode(concat(array(lit(None)), other_month_refunds)).alias("refund"),
    )
    refund = col("refund")

    def choose_by_row_kind(order_value: Column, refund_value: Column) -> Column:
        return when(refund.isNull(), order_value).otherwise(refund_value)

    remaining_gross = col("gross") - col("netted_amount")
    remaining_tax = col("tax_left")
    gross = choose_by_row_kind(floor_at_zero(remaining_gross), -refund["paid"])
    return entries.withColumns(
        {
            "row_kind": choose_by_row_kind(lit("order"), lit("refund")),
            MONTH: choose_by_row_kind(col("order_month"), refund["refund_month"]),
            GROSS: gross,
            TAX: when(gross == 0, zero()).otherwise(
                choose_by_row_kind(remaining_tax, -refund["refund_tax"])
            ),
            NET: choose_by_row_kind(
                floor_at_zero(remaining_gross - remaining_tax),
                refund["refund_tax"] - refund["paid"],
            ),
        }
    )


def report_rows(
    entries: DataFrame, channel_words: Sequence[str] = CHANNEL_WORDS
) -> DataFrame:
    """Project entries with `REPORT_FIELDS` to the report schema: 22 columns plus one flag per channel."""
    return entries.select(*_report_columns(tuple(channel_words)))


@cache
def _report_columns(channel_words: tuple[str, ...]) -> tuple[Column | str, ...]:
    is_order = col("refund").isNull()
    shows_refund = is_order & col("has_named_payment")
    refund_at = when(shows_refund, col("last_paid_at")).otherwise(
        col("refund.refund_at")
    )
    return (
        "order_id",
        "order_name",
        MONTH,
        format_report_date(col("order_at")).alias("order_date"),
        "shipping_country_code",
        "shipping_state_code",
        "payment_currency",
        when(is_order & (col(GROSS) == 0), zero())
        .otherwise(col("tax_rate"))
        .alias("tax_rate"),
        *(
            when(is_order, col(name)).alias(f"{name}_presentment_original")
            for name in _ORIGINAL_AMOUNTS
        ),
        GROSS,
        TAX,
        NET,
        *channel_flags(col("tags"), channel_words),
        "tags",
        "payment_gateway_names",
        "order_note",
        format_report_date(refund_at).alias("same_month_refund_date"),
        month_of(refund_at).alias("same_month_refund_yyyymm"),
        when(shows_refund, -col("netted_amount")).alias(
            "same_month_refund_amount_presentment"
        ),
    )


def corrected_entries(documents: DataFrame, month: str) -> DataFrame:
    """Return the corrected report amounts for a month, including the refund ID of each refund row."""
    orders = versions.current_orders(
        documents, *BOOKING_FIELDS, search=may_match_months([month])
    )
    entries = book_per_document(orders, ReportMode.CORRECTED).filter(
        col(MONTH) == month
    )
    return entries.select(
        "order_id", "row_kind", "refund.refund_id", "payment_currency", GROSS, TAX, NET
    )


def correction_bridge(documents: DataFrame) -> DataFrame:
    """Reconcile `standard` totals to `corrected` totals step by step, per month and currency.

    `repeated_documents` is the change from booking only each order's current document, and
    `multiplied_refunds` is the additional change from counting each of its refunds once.
    """
    parsed = parse_orders(versions.with_tie_break(documents), "usable", *BOOKING_FIELDS)
    stored = materialize(
        parsed.select(
            "order_id",
            "loaded_at",
            versions.TIE_BREAK_COLUMN,
            "usable",
            *BOOKING_FIELDS,
        )
    )
    current = versions.current_orders(stored, *BOOKING_FIELDS)
    # Pair each booking variant with the sign of its contribution to each step.
    variants = [
        (book_pooled(stored), {"standard": 1, "repeated_documents": -1}),
        (
            book_per_document(current),
            {"repeated_documents": 1, "multiplied_refunds": -1},
        ),
        (
            book_per_document(current, ReportMode.CORRECTED),
            {"multiplied_refunds": 1, "corrected": 1},
        ),
    ]
    group_keys = [MONTH, "payment_currency"]
    amount_cols = ["gross", "tax", "net"]

    def compute_step_totals(entries: DataFrame, signs: dict[str, int]) -> DataFrame:
        totals = entries.groupBy(*group_keys).agg(
            count("*").alias("report_rows"), *sum_shown_amounts(*amount_cols)
        )
        step_signs = map_from_arrays(lit(list(signs)), lit(list(signs.values())))
        return totals.select("*", explode(step_signs).alias("step", "sign"))

    step_totals = reduce(
        DataFrame.unionByName, (compute_step_totals(*variant) for variant in variants)
    )
    signed_sums = (
        F.sum(col(name) * col("sign")).alias(name)
        for name in ["report_rows", *amount_cols]
    )
    return step_totals.groupBy(*group_keys, "step").agg(*signed_sums)


def compute_restatement(
    documents: DataFrame, events: DataFrame, closed_through: str
) -> DataFrame:
    """Compute each order's impact on closed-month totals if the change feed were applied.

    Documents are prefiltered, so few are parsed other than those for orders in the feed.
    """
    fields = [*BOOKING_FIELDS, "tags"]
    candidates = prefilter_for_join(documents, events.select("order_id"))
    stored = versions.as_loaded_version(
        versions.current_orders(candidates, "loaded_at", *fields)
    )
    latest_events = versions.get_latest_events(
        versions.parse_events(events, *fields), *fields
    )

    before = struct(
        lit(False).alias("is_after"), *(f"stored.{name}" for name in fields)
    )
    after = struct(lit(True).alias("is_after"), *fields)
    before_after = versions.get_superseding_events(latest_events, stored).select(
        "order_id", inline(array(before, after))
    )
    sales = before_after.select("*", *channel_flags(col("tags"))).filter(
        is_reportable_sale()
    )
    entries = book_per_document(sales).filter(col(MONTH) <= closed_through)

    is_after = col("is_after")
    changes = entries.groupBy("order_id", MONTH, "payment_currency").agg(
        total(GROSS, where=~is_after).alias("gross_before"),
        total(GROSS, where=is_after).alias("gross_after"),
        (total(TAX, where=is_after) - total(TAX, where=~is_after)).alias("tax_change"),
        (total(NET, where=is_after) - total(NET, where=~is_after)).alias("net_change"),
    )
    return changes.filter(
        "gross_before != gross_after or tax_change != 0 or net_change != 0"
    )
