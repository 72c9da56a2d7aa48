"""Net refunds against orders from the same month for the monthly report.

The standard report effectively cross joins an order's paying transactions with its refunds, so amounts
are counted once per refund and tax once per transaction. This fan-out is preserved because closed months
were booked that way. The join is never executed here: its sums are computed as totals times counts.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    greatest,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions import refunds as refund_lists
from tillbook.functions.money import MONEY_TYPE, coalesce_to_zero, total
from tillbook.functions.preselection import may_match_months, may_have_refunds
from tillbook.sources.documents import apply_preselection, parse_orders


class ReportMode(StrEnum):
    """How a report counts orders and refunds."""

    STANDARD = "standard"
    """Count every stored copy of an order, with fan-out between its same-month refunds and transactions."""

    CORRECTED = "corrected"
    """Count only an order's current document, and each of its refunds once."""


def netted_amount(mode: ReportMode) -> Column:
    """Compute the amount to deduct from an order, given its refund totals."""
    multiplier = col("refund_groups") if mode == ReportMode.STANDARD else lit(1)
    return coalesce_to_zero((col("paid") * multiplier).cast(MONEY_TYPE))


def netted_tax(mode: ReportMode) -> Column:
    """Compute the tax to deduct from an order, given its refund totals."""
    multiplier = (
        greatest("paying_transactions", lit(1))
        if mode == ReportMode.STANDARD
        else lit(1)
    )
    return coalesce_to_zero((col("refund_tax") * multiplier).cast(MONEY_TYPE))


def same_month_refunds() -> Column:
    """Return a parsed order's refunds that are dated in the order month."""
    return refund_lists.filter_refunds_by_month(col("refunds"), col("order_month"))


def with_document_refund_totals(orders: DataFrame) -> DataFrame:
    """Add same-month refund totals per document, without a shuffle."""
    refunds = col("same_month_refunds")
    refund_keys = transform(
        refunds, lambda refund: struct(refund["refund_id"], refund["refund_at"])
    )
    paying_refunds = F.filter(refunds, lambda refund: refund["paying_transactions"] > 0)
    transactions = flatten(refunds["transactions"])
    totals = {
        "refund_groups": size(array_distinct(refund_keys)),
        "paying_transactions": size(refund_lists.filter_payments(transactions)),
        "paid": refund_lists.total_refund_amount(refunds),
        "refund_tax": refund_lists.total_refund_tax(refunds),
        "has_named_payment": refund_lists.has_payment_with_id(transactions),
        "last_paid_at": array_max(paying_refunds["refund_at"]),
    }
    return orders.withColumn("same_month_refunds", same_month_refunds()).withColumns(
        totals
    )


def pooled_refund_totals(orders: DataFrame) -> DataFrame:
    """Aggregate same-month refunds by `order_id` and `order_month` across all copies of each order.

    Refunds and payments are pre-aggregated by their own keys. Two distinct counts in one aggregation
    would make Spark expand every row into three, including rows for the many orders without refunds.
    """
    refunds = orders.select(
        "order_id", "order_month", inline_outer(same_month_refunds())
    )
    payments = refund_lists.filter_payments(col("transactions"))
    exploded = refunds.withColumn(
        "payment", explode_outer(concat(array(lit(None)), payments))
    )

    refund_at = col("refund_at")
    is_payment = col("payment").isNotNull()
    paid_at = when(is_payment, refund_at)
    refund_key = when(
        ~is_payment & refund_at.isNotNull(), struct("refund_id", "refund_at")
    ).alias("identity")
    subtotals = exploded.groupBy(
        "order_id", "order_month", refund_key, "payment.transaction_id"
    ).agg(
        count("payment").alias("payments"),
        F.sum("payment.amount").alias("paid"),
        total("refund_tax", where=~is_payment).alias("refund_tax"),
        F.min(paid_at).alias("first_paid_at"),
        F.max(paid_at).alias("last_paid_at"),
    )
    return subtotals.groupBy("order_id", "order_month").agg(
        count("identity").alias("refund_groups"),
        F.sum("payments").alias("paying_transactions"),
        total("paid").alias("paid"),
        total("refund_tax").alias("refund_tax"),
        (count("transaction_id") > 0).alias("has_named_payment"),
        F.max("last_paid_at").alias("last_paid_at"),
        coalesce(F.min("first_paid_at"), F.min("identity.refund_at")).alias(
            "first_refund_at"
        ),
        coalesce(F.max("last_paid_at"), F.max("identity.refund_at")).alias(
            "last_refund_at"
        ),
        count("transaction_id").cast("int").alias("refund_ops_count"),
    )


def _orders_in_month(documents: DataFrame, month: str) -> DataFrame:
    orders = parse_orders(
        apply_preselection(documents, may_match_months([month])),
        "order_month",
        "refunds",
    )
    return orders.filter(col("order_month") == month)


def _netted_refunds(documents: DataFrame, month: str) -> DataFrame:
    candidates = apply_preselection(documents, may_have_refunds())
    return _orders_in_month(candidates, month).select(
        "order_id", inline(same_month_refunds())
    )


def netted_transactions(documents: DataFrame, month: str) -> DataFrame:
    """Return the paying transactions of same-month refunds for orders placed in `month`."""
    refunds = _netted_refunds(documents, month)
    payments = refunds.select(
        "order_id",
        "refund_at",
        inline(refund_lists.filter_payments(col("transactions"))),
    )
    return payments.select(
        "order_id",
        "transaction_id",
        col("amount").alias("amount_presentment"),
        col("refund_at").alias("refund_created_at"),
    )


def netted_taxes(documents: DataFrame, month: str) -> DataFrame:
    """Return the tax per same-month refund for orders placed in `month`, summed over all its occurrences.

    The tax is null if none of the refund's lines specifies one.
    """
    refunds = _netted_refunds(documents, month)
    return refunds.groupBy(
        "order_id", "refund_id", col("refund_at").alias("refund_created_at")
    ).agg(count("*").alias("listings"), F.sum("stated_tax").alias("refund_tax"))


def netted_totals(documents: DataFrame, month: str) -> DataFrame:
    """Return the standard report's deductions and the refund timestamps for every order placed in `month`."""
    return pooled_refund_totals(_orders_in_month(documents, month)).select(
        "order_id",
        netted_amount(ReportMode.STANDARD).alias("refund_amount"),
        netted_tax(ReportMode.STANDARD).alias("refund_tax"),
        "first_refund_at",
        "last_refund_at",
        "refund_ops_count",
    )


def multiply_counted(documents: DataFrame) -> DataFrame:
    """Find orders in any month whose refunds the standard report counts more than once."""
    orders = parse_orders(
        apply_preselection(documents, may_have_refunds()), "order_month", "refunds"
    )
    comparison = pooled_refund_totals(orders).select(
        "order_id",
        "order_month",
        "refund_groups",
        "paying_transactions",
        col("paid").alias("plain_amount"),
        netted_amount(ReportMode.STANDARD).alias("reported_amount"),
        col("refund_tax").alias("plain_tax"),
        netted_tax(ReportMode.STANDARD).alias("reported_tax"),
    )
    return comparison.filter(
        "reported_amount != plain_amount or reported_tax != plain_tax"
    )
