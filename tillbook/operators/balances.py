"""Balances by order, customer and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from tillbook.functions.money import total
from tillbook.functions.periods import month_of
from tillbook.operators.report import MONTH, is_order_row, sum_shown_amounts
from tillbook.operators.skew import with_running_total
from tillbook.operators.versions import current_orders


def order_balances(report: DataFrame) -> DataFrame:
    """Return each order's remaining balance and balance status across all stored months."""
    balances = report.groupBy("order_id", "payment_currency").agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        count_if(is_order_row()).alias("order_rows"),
        count_if(~is_order_row()).alias("refund_rows"),
        *sum_shown_amounts("gross", "tax", "net"),
    )
    balance_status = (
        when(col("order_rows") == 0, "refund_only")
        .when(col("gross") < 0, "negative")
        .when(col("gross") == 0, "zero")
        .otherwise("positive")
    )
    return balances.withColumn("standing", balance_status)


def _build_ledger_entries(orders: DataFrame, *columns: str) -> DataFrame:
    """Build one entry per order and one negative entry per refund, numbered from 0 within each order."""

    def build_entry(entry_no: Column, timestamp: Column, amount: Column) -> Column:
        return struct(
            entry_no.alias("entry_no"),
            timestamp.alias("entry_at"),
            amount.alias("amount"),
        )

    sale = build_entry(lit(0), col("order_at"), col("gross"))
    refunds = transform(
        "refunds",
        lambda refund, index: build_entry(
            index + 1, refund["refund_at"], -refund["paid"]
        ),
    )
    return orders.select(*columns, inline(concat(array(sale), refunds))).filter(
        "entry_at is not null"
    )


def customer_statements(documents: DataFrame) -> DataFrame:
    """Return each customer's orders and refunds per currency, with a running balance.

    To avoid skew, large accounts such as resellers are split across tasks in proportion to their row count.
    """
    keys = ["customer_id", "payment_currency"]
    orders = current_orders(documents, *keys, "order_at", "gross", "refunds")
    entries = _build_ledger_entries(
        orders.dropna(subset=["customer_id", "order_at", "gross"]), *keys, "order_id"
    )
    return with_running_total(
        entries, keys, ["entry_at", "order_id", "entry_no"], "amount", "balance"
    )


def daily_sales_and_refunds(documents: DataFrame) -> DataFrame:
    """Return daily sales, refunds and the month-to-date balance per currency, filling date gaps with zeros."""
    orders = current_orders(
        documents, "payment_currency", "order_at", "gross", "refunds"
    )
    entries = _build_ledger_entries(
        orders.filter("payment_currency is not null"), "payment_currency"
    )
    is_sale = col("entry_no") == 0
    metrics = {
        "orders": count_if(is_sale),
        "refunds": count_if(~is_sale),
        "gross": total("amount", where=is_sale),
        "paid": -total("amount", where=~is_sale),
    }
    active_days = entries.groupBy(
        "payment_currency", col("entry_at").cast("date").alias("day")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))

    next_active_day = lead("day").over(
        Window.partitionBy("payment_currency").orderBy("day")
    )
    day_offset = col("days_on")
    all_days = (
        active_days.withColumn(
            "quiet_days", coalesce(datediff(next_active_day, "day") - 1, lit(0))
        )
        .withColumn("days_on", explode(sequence(lit(0), "quiet_days")))
        .select(
            "payment_currency",
            date_add("day", day_offset).alias("calendar_day"),
            *(
                when(day_offset == 0, col(name)).otherwise(0).alias(name)
                for name in metrics
            ),
        )
    )
    month_window = Window.partitionBy(
        "payment_currency", month_of(col("calendar_day"))
    ).orderBy("calendar_day")
    return all_days.withColumn(
        "month_to_date", F.sum(col("gross") - col("paid")).over(month_window)
    )
