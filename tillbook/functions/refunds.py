"""Column expressions for parsing and aggregating the refunds in an order document."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    exists,
    lit,
    size,
    struct,
    transform,
)

from tillbook.functions.json_values import number, offset_minutes, wall_clock
from tillbook.functions.money import array_sum, array_sum_or_zero, coalesce_to_zero
from tillbook.functions.periods import month_of
from tillbook.functions.pricing import amount


def typed_refunds(refunds: Column, payment_currency: Column) -> Column:
    """Parse an order's refunds into a non-null array of structs, preserving their order.

    Each struct has `refund_id`, `refund_at`, `refund_month`, `utc_offset`, `transactions`,
    `paying_transactions`, `paid` and `refund_tax`. A transaction is flagged `paying` if it is in the
    order's payment currency, regardless of kind or status, and `paid` sums those transactions.
    `stated_tax` equals `refund_tax`, but is null instead of 0 when no line item has a tax amount.
    """

    def parse_transaction(transaction: Column) -> Column:
        return struct(
            transaction["id"].alias("transaction_id"),
            transaction["kind"].alias("kind"),
            transaction["status"].alias("status"),
            number(transaction["amount"]).alias("amount"),
            transaction["currency"].alias("transaction_currency"),
            coalesce(transaction["currency"] == payment_currency, lit(False)).alias(
                "paying"
            ),
        )

    def parse_refund(refund: Column) -> Column:
        line_tax = array_sum(
            refund["refund_line_items"], lambda line: amount(line["total_tax_set"])
        )
        return struct(
            refund["id"].alias("refund_id"),
            wall_clock(refund["created_at"]).alias("refund_at"),
            offset_minutes(refund["created_at"]).alias("utc_offset"),
            coalesce(
                transform(refund["transactions"], parse_transaction), array()
            ).alias("transactions"),
            line_tax.alias("stated_tax"),
        )

    def with_totals(refund: Column) -> Column:
        payments = filter_payments(refund["transactions"])
        return (
            refund.withField("refund_tax", coalesce_to_zero(refund["stated_tax"]))
            .withField("refund_month", month_of(refund["refund_at"]))
            .withField("paying_transactions", size(payments))
            .withField(
                "paid", array_sum_or_zero(payments, lambda payment: payment["amount"])
            )
        )

    return coalesce(transform(transform(refunds, parse_refund), with_totals), array())


def refund_times(refunds: Column) -> Column:
    """Return each refund's timestamp, or null if it is undated. Much cheaper than `typed_refunds`."""
    return coalesce(transform(refunds["created_at"], wall_clock), array())


def filter_payments(transactions: Column) -> Column:
    """Return the parsed transactions flagged as `paying`."""
    return F.filter(transactions, lambda transaction: transaction["paying"])


def has_payment_with_id(transactions: Column) -> Column:
    """Return whether any `paying` transaction has a non-null ID."""
    return exists(
        transactions,
        lambda transaction: transaction["paying"]
        & transaction["transaction_id"].isNotNull(),
    )


def filter_dated_refunds(refunds: Column) -> Column:
    """Return the parsed refunds with a non-null timestamp."""
    return F.filter(refunds, lambda refund: refund["refund_at"].isNotNull())


def filter_refunds_by_month(refunds: Column, month: Column) -> Column:
    """Return the parsed refunds dated in the given month."""
    return F.filter(refunds, lambda refund: refund["refund_month"] == month)


def total_refund_amount(refunds: Column) -> Column:
    """Sum the refunded amount across parsed refunds."""
    return array_sum_or_zero(refunds, lambda refund: refund["paid"])


def total_refund_tax(refunds: Column) -> Column:
    """Sum the refunded tax across parsed refunds."""
    return array_sum_or_zero(refunds, lambda refund: refund["refund_tax"])


def deduplicate_refunds(refunds: Column) -> Column:
    """Deduplicate parsed refunds by ID, keeping the first occurrence and all refunds with a null ID."""
    refund_ids = refunds["refund_id"]
    return F.filter(
        refunds,
        lambda refund, index: (
            refund["refund_id"].isNull()
            | (array_position(refund_ids, refund["refund_id"]) == index + 1)
        ),
    )
