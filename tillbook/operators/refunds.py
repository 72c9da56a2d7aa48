"""Refund analysis across all months: ledger, audits, cohorts and the reserve for future refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    lit,
    posexplode_outer,
    row_number,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions.money import floor_at_zero, safe_divide, total
from tillbook.functions.periods import to_month_index
from tillbook.functions.preselection import may_have_refunds
from tillbook.functions.refunds import (
    filter_dated_refunds,
    total_refund_amount,
    total_refund_tax,
)
from tillbook.operators.versions import current_orders
from tillbook.sources.documents import apply_preselection, parse_orders

_COHORT_KEY = ("order_month", "payment_currency")


def explode_refunds(orders: DataFrame, *columns: str) -> DataFrame:
    """Explode parsed orders into one row per refund, with `columns`, its array index `refund_no` and its fields."""
    # With a non-outer generator, Catalyst would evaluate all refunds a second time to filter out empty arrays.
    exploded = orders.select(
        *columns, posexplode_outer("refunds").alias("refund_no", "refund")
    )
    return exploded.filter("refund_no is not null").select(
        *columns, "refund_no", "refund.*"
    )


def _stored_refunds(documents: DataFrame) -> DataFrame:
    orders = parse_orders(
        apply_preselection(documents, may_have_refunds()), *_COHORT_KEY, "refunds"
    )
    return explode_refunds(orders, "order_id", *_COHORT_KEY)


def _refunded_orders(documents: DataFrame, *fields: str) -> DataFrame:
    return current_orders(
        documents, *fields, "refunds", search=may_have_refunds()
    ).filter(size("refunds") > 0)


def ledger(documents: DataFrame) -> DataFrame:
    """List every refund in every stored document, and whether it falls before, in or after the order month."""
    refund_month = col("refund_month")
    order_month = col("order_month")
    timing = (
        when(refund_month == order_month, "same_month")
        .when(refund_month > order_month, "later_month")
        .when(refund_month < order_month, "earlier_month")
    )
    metrics = ["paying_transactions", "paid", "refund_tax", timing.alias("timing")]
    return _stored_refunds(documents).select(
        "order_id", "refund_id", "refund_at", "refund_month", *_COHORT_KEY, *metrics
    )


def summarize_transaction_treatments(documents: DataFrame) -> DataFrame:
    """Aggregate refund transactions by how the report treats them.

    The report filters transactions only by currency, so it also counts failed and voided ones.
    """
    refunds = _stored_refunds(documents)
    transactions = refunds.select(
        "order_id", "order_month", "refund_month", inline("transactions")
    )
    treatment = (
        when(col("order_month").isNull() | col("refund_month").isNull(), "no_month")
        .when(~col("paying"), "other_currency")
        .when((col("kind") == "refund") & (col("status") == "success"), "counted")
        .otherwise("counted_unsettled")
    )
    keys = [
        "refund_month",
        "transaction_currency",
        "kind",
        "status",
        treatment.alias("treatment"),
    ]
    return transactions.groupBy(*keys).agg(
        count("*").alias("transactions"),
        count_distinct("order_id").alias("orders"),
        total("amount").alias("amount"),
    )


def over_refunded(documents: DataFrame) -> DataFrame:
    """Find current orders whose refunded amount or tax exceeds what was charged."""

    def excess(refunded_col: str, charged_col: str) -> Column:
        return when(
            col(charged_col).isNotNull(),
            floor_at_zero(col(refunded_col) - col(charged_col)),
        )

    fields = [*_COHORT_KEY, "gross", "tax"]
    totals = _refunded_orders(documents, *fields).select(
        "order_id",
        *fields,
        size("refunds").alias("refunds"),
        total_refund_amount(col("refunds")).alias("total_paid"),
        total_refund_tax(col("refunds")).alias("total_refund_tax"),
    )
    excess_cols = {
        "excess_amount": excess("total_paid", "gross"),
        "excess_tax": excess("total_refund_tax", "tax"),
    }
    return totals.withColumns(excess_cols).filter("excess_amount > 0 or excess_tax > 0")


def most_refunded(documents: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` current orders by refunded amount for each refund month and currency.

    Spark also applies the rank limit on `place` before the shuffle, so no task receives an entire month.
    """
    orders = _refunded_orders(documents, *_COHORT_KEY, "gross").filter(
        "payment_currency is not null"
    )
    order_cols = ["order_id", "order_month", "gross"]
    partition_cols = ["refund_month", "payment_currency"]
    monthly_totals = (
        orders.select(
            *order_cols,
            "payment_currency",
            inline(filter_dated_refunds(col("refunds"))),
        )
        .groupBy(*order_cols, *partition_cols)
        .agg(count("*").cast("int").alias("refunds"), total("paid").alias("paid"))
        .filter("paid > 0")
    )
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("paid"), "order_id")
    )
    ranked = monthly_totals.withColumn("place", rank).filter(col("place") <= top_n)
    return ranked.select(*partition_cols, "place", *order_cols, "refunds", "paid")


def build_refund_cohorts(documents: DataFrame) -> DataFrame:
    """Aggregate refunds for each monthly sales cohort by `age` in calendar months. Age 0 is always included."""

    def build_entry(age: Column, gross: Column, paid: Column) -> Column:
        return struct(age.alias("age"), gross.alias("gross"), paid.alias("paid"))

    def to_entry(refund: Column) -> Column:
        age = to_month_index(refund["refund_month"]) - to_month_index(
            col("order_month")
        )
        return build_entry(age, lit(None), refund["paid"])

    sale = build_entry(lit(0), col("gross"), lit(None))
    totals_by_age = (
        current_orders(documents, *_COHORT_KEY, "gross", "refunds")
        .dropna(subset=["order_month", "gross"])
        .select(
            *_COHORT_KEY,
            inline(
                concat(
                    array(sale),
                    transform(filter_dated_refunds(col("refunds")), to_entry),
                )
            ),
        )
        .groupBy(*_COHORT_KEY, "age")
        .agg(
            total("gross").alias("gross"),
            count("paid").alias("refunds"),
            total("paid").alias("paid"),
        )
    )
    cohort_window = Window.partitionBy(*_COHORT_KEY)
    cumulative = totals_by_age.select(
        *_COHORT_KEY,
        "age",
        F.sum("gross").over(cohort_window).alias("cohort_gross"),
        "refunds",
        "paid",
        F.sum("paid").over(cohort_window.orderBy("age")).alias("cumulative_paid"),
    )
    return cumulative.withColumn(
        "cumulative_share", safe_divide(col("cumulative_paid"), col("cohort_gross"))
    )


def estimate_refund_reserve(
    cohorts: DataFrame, closing_month: str, horizon: int
) -> DataFrame:
    """Estimate future refunds for each cohort from `build_refund_cohorts`, up to `horizon` months after the sale.

    For each age a cohort hasn't reached, its refund rate (refunds as a share of gross) is assumed to
    match that of the cohorts in the same currency that have reached that age.
    """
    ages = range(1, horizon + 1)
    closed_cohorts = cohorts.filter(
        col("payment_currency").isNotNull() & (col("order_month") <= closing_month)
    )
    per_cohort = closed_cohorts.groupBy(*_COHORT_KEY, "cohort_gross").agg(
        *(
            total("paid", where=col("age") == age).alias(f"paid_at_{age}")
            for age in ages
        )
    )
    cohort_age = to_month_index(lit(closing_month)) - to_month_index(col("order_month"))
    window = Window.partitionBy("payment_currency")

    def estimate_refund_rate(age: int) -> Column:
        paid, gross = (
            F.sum(when(cohort_age >= age, col(name))).over(window)
            for name in (f"paid_at_{age}", "cohort_gross")
        )
        return coalesce(when(cohort_age < age, safe_divide(paid, gross)), lit(0.0))

    return per_cohort.select(
        *_COHORT_KEY,
        "cohort_gross",
        greatest(horizon - cohort_age, lit(0)).alias("open_ages"),
        (
            col("cohort_gross").cast("double") * sum(map(estimate_refund_rate, ages))
        ).alias("reserve"),
    )
