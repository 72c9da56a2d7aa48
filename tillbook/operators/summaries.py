"""Roll-ups of monthly report rows. Currencies are never converted or added together.

Each starts with one partial aggregation, so windows and pivots operate only on group totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    get,
    grouping_id,
    lit,
    size,
    when,
)

from tillbook.functions import labels
from tillbook.functions.labels import is_reportable_sale, parse_gateways, market_label
from tillbook.functions.money import MONEY_TYPE, safe_divide, total
from tillbook.functions.periods import to_month_index
from tillbook.operators.report import (
    GROSS,
    MONTH,
    NET,
    TAX,
    is_order_row,
    sum_shown_amounts,
)
from tillbook.policy import Breakdown

_COUNTRY = "shipping_country_code"


def _filter_sales(report: DataFrame, months: Sequence[str]) -> DataFrame:
    return report.filter(col(MONTH).isin(*months) & is_reportable_sale())


def _country_label() -> Column:
    return market_label(col(_COUNTRY)).alias("country_label")


def sales_by_market(
    report: DataFrame,
    months: Sequence[str],
    merge_other_markets: bool = False,
    breakdown: Breakdown = Breakdown(),
) -> DataFrame:
    """Sum tax, gross and net by month, country, currency and channel flags.

    Countries outside the main markets share a label. Each keeps its own row under that label, to match
    finance's existing summaries, unless `merge_other_markets` is set to combine them.
    """
    channel_cols = [
        labels.flag_name(keyword)
        for keyword in breakdown.channel_words
        if keyword != breakdown.excluded_word
    ]
    flagged = with_channel_flags(
        report, [*breakdown.channel_words, breakdown.excluded_word]
    )
    sales = flagged.filter(
        col(MONTH).isin(*months) & is_reportable_sale(breakdown.excluded_word)
    )
    label = market_label(col(_COUNTRY), breakdown.main_markets)
    if merge_other_markets:
        sales = sales.withColumn(_COUNTRY, label)
    grouped = sales.groupBy(MONTH, _COUNTRY, "payment_currency", *channel_cols)
    return grouped.agg(*sum_shown_amounts("tax", "gross", "net")).withColumn(
        _COUNTRY, label
    )


def with_channel_flags(report: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Ensure the report has a flag column for each keyword, deriving missing flags from the tags."""
    missing_keywords = [
        keyword
        for keyword in dict.fromkeys(keywords)
        if labels.flag_name(keyword) not in report.columns
    ]
    return report.select("*", *labels.channel_flags(col("tags"), missing_keywords))


def sales_by_channel(
    report: DataFrame, months: Sequence[str], breakdown: Breakdown
) -> DataFrame:
    """Aggregate row count, gross, tax and net by month, market, currency and first channel matching the tags."""
    tags = col("tags")
    sales = report.filter(
        col(MONTH).isin(*months)
        & ~labels.contains_keyword(tags, breakdown.excluded_word)
    )
    market = market_label(col(_COUNTRY), breakdown.main_markets).alias("market")
    channel = labels.first_channel(tags, breakdown.channel_words).alias("channel")
    grouped = sales.groupBy(MONTH, market, channel, "payment_currency")
    return grouped.agg(
        count("*").alias("report_rows"), *sum_shown_amounts("gross", "tax", "net")
    )


def sales_with_subtotals(report: DataFrame, months: Sequence[str]) -> DataFrame:
    """Aggregate sales per currency at four levels: month and market, month, market, and grand total."""
    base_totals = (
        _filter_sales(report, months)
        .groupBy("payment_currency", MONTH, _country_label())
        .agg(count("*").alias("report_rows"), *sum_shown_amounts("tax", "gross", "net"))
    )
    # Ordered by `grouping_id`, which has a bit set for each rolled-up column.
    levels = {
        "month_country": [MONTH, "country_label"],
        "month": [MONTH],
        "country": ["country_label"],
        "total": [],
    }
    group_keys = ["payment_currency", MONTH, "country_label"]
    metric_cols = ["report_rows", "tax", "gross", "net"]
    totals = base_totals.groupingSets(
        [["payment_currency", *level_keys] for level_keys in levels.values()],
        *group_keys,
    ).agg(
        get(lit(list(levels)), grouping_id().cast("int")).alias("total_level"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    return totals.select("total_level", *group_keys, *metric_cols)


def pivot_net_sales(report: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot net sales to one row per market and currency, with one column per month plus a total."""
    monthly_sums = [
        total(NET, where=col(MONTH) == month).alias(f"net_{month}") for month in months
    ]
    grouped = _filter_sales(report, months).groupBy(
        _country_label(), "payment_currency"
    )
    return grouped.agg(*monthly_sums, total(NET).alias("net_total"))


def net_sales_growth(report: DataFrame) -> DataFrame:
    """Compare each market's net sales with those exactly one and twelve calendar months earlier."""
    market_keys = [_COUNTRY, "payment_currency"]
    monthly = (
        report.filter(is_reportable_sale())
        .groupBy(MONTH, *market_keys)
        .agg(*sum_shown_amounts("net"))
    )
    month_window = Window.partitionBy(*market_keys).orderBy(to_month_index(col(MONTH)))
    with_prior_periods = monthly.withColumns(
        {
            "net_previous_month": F.max("net").over(month_window.rangeBetween(-1, -1)),
            "net_previous_year": F.max("net").over(month_window.rangeBetween(-12, -12)),
        }
    )
    prior_net = col("net_previous_year")
    return with_prior_periods.withColumn(
        "yearly_growth",
        when(prior_net > 0, safe_divide(col("net") - prior_net, prior_net)),
    )


def sales_by_gateway(report: DataFrame) -> DataFrame:
    """Sum booked gross per month, currency and payment gateway.

    The split of a multi-gateway payment is unknown, so those rows are reported separately and counted
    in full under each gateway. Rows are pre-aggregated by gateway list, so each list is parsed once per group.
    """
    list_totals = report.groupBy(
        MONTH, "payment_currency", "payment_gateway_names"
    ).agg(count("*").alias("report_rows"), *sum_shown_amounts("gross"))
    parsed = list_totals.withColumn(
        "gateways", parse_gateways(col("payment_gateway_names"))
    )
    is_multi_gateway = size("gateways") > 1

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        row_count = F.sum(when(condition, col("report_rows")).otherwise(0))
        return [
            row_count.alias(f"{prefix}_rows"),
            total("gross", where=condition).alias(f"{prefix}_gross"),
        ]

    return (
        parsed.withColumn("gateway", explode_outer("gateways"))
        .groupBy(MONTH, "payment_currency", "gateway")
        .agg(
            *build_aggregates("sole", ~is_multi_gateway),
            *build_aggregates("shared", is_multi_gateway),
        )
    )


def control_totals(report: DataFrame) -> DataFrame:
    """Compute row counts, distinct orders and shown totals per month and currency across all channels."""
    return report.groupBy(MONTH, "payment_currency").agg(
        count("*").alias("report_rows"),
        count_if(is_order_row()).alias("order_rows"),
        count_if(~is_order_row()).alias("refund_rows"),
        count_distinct("order_id").alias("orders"),
        *sum_shown_amounts("gross", "tax", "net"),
    )


def summarize_identity_violations(report: DataFrame) -> DataFrame:
    """Count rows that fail accounting checks and sum their differences per month, currency and check."""
    gross = col(GROSS)
    original_gross = col("gross_presentment_original")
    net_difference = col(NET) - (gross - col(TAX))
    gross_after_refund = original_gross + col("same_month_refund_amount_presentment")
    # Each check evaluates to the difference for a failing row, and null otherwise.
    checks = {
        "net_not_gross_less_tax": when(net_difference != 0, net_difference),
        "unpriced_order": when(is_order_row() & original_gross.isNull(), 0),
        "refund_above_gross": when(
            is_order_row() & (gross_after_refund < 0), gross_after_refund
        ),
        "positive_refund": when(~is_order_row() & (gross > 0), gross),
    }
    group_keys = [MONTH, "payment_currency"]
    differences = report.select(
        *group_keys,
        *(check.cast(MONEY_TYPE).alias(name) for name, check in checks.items()),
    )
    failures = differences.unpivot(
        group_keys, list(checks), "check_name", "difference"
    ).dropna(subset="difference")
    return failures.groupBy(*group_keys, "check_name").agg(
        count("*").alias("failed_rows"), total("difference").alias("difference")
    )
