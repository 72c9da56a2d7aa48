"""Aggregations for tax filings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    substring,
)

from tillbook.functions.labels import is_reportable_sale
from tillbook.functions.money import MONEY_TYPE, floor_at_zero, coalesce_to_zero, total
from tillbook.functions.periods import parse_report_date, month_of, month_to_quarter
from tillbook.operators.report import MONTH, NET, TAX, is_order_row, sum_shown_amounts
from tillbook.operators.versions import current_orders
from tillbook.policy import SALES_TAX_COUNTRY

_COUNTRY = "shipping_country_code"


def quarterly_vat(report: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum net sales and VAT per quarter, country and rate, for the countries in the VAT table.

    Rows whose `sale_quarter` differs from their `booked_quarter` are corrections to another period.
    """
    group_keys = [_COUNTRY, "payment_currency", "tax_rate"]
    daily = (
        report.filter(is_reportable_sale())
        .groupBy(MONTH, "order_date", *group_keys)
        .agg(count("*").alias("report_rows"), *sum_shown_amounts("net", "tax"))
    )
    quarterly = daily.groupBy(
        month_to_quarter(col(MONTH)).alias("booked_quarter"),
        month_to_quarter(month_of(parse_report_date(col("order_date")))).alias(
            "sale_quarter"
        ),
        *group_keys,
    ).agg(*(F.sum(name).alias(name) for name in ("report_rows", "net", "tax")))
    vat_totals = quarterly.join(rates, _COUNTRY, "left_semi").select(*quarterly.columns)
    return vat_totals.withColumn("tax_rate", col("tax_rate").cast(MONEY_TYPE))


def sales_tax_by_state(report: DataFrame) -> DataFrame:
    """Sum sales, untaxed sales and sales tax per state and month, with year-to-date orders and net sales."""
    state_keys = ["shipping_state_code", "payment_currency"]
    monthly = (
        report.filter((col(_COUNTRY) == SALES_TAX_COUNTRY) & is_reportable_sale())
        .groupBy(MONTH, *state_keys)
        .agg(
            count_if(is_order_row()).alias("orders"),
            *sum_shown_amounts("gross", "tax", "net"),
            total(NET, where=col("tax_rate") == 0).alias("untaxed_net"),
        )
    )
    ytd_window = Window.partitionBy(*state_keys, substring(MONTH, 1, 4)).orderBy(MONTH)
    return monthly.withColumns(
        {f"ytd_{name}": F.sum(name).over(ytd_window) for name in ("orders", "net")}
    )


def tax_payable(report: DataFrame) -> DataFrame:
    """Compute monthly tax payable per country and currency, carrying forward credit from negative months.

    No recursion is needed: the tax paid to date is the running maximum of cumulative tax, and the
    credit is the difference between that maximum and the current cumulative total.
    """
    account_keys = [_COUNTRY, "payment_currency"]
    month_window = Window.partitionBy(*account_keys).orderBy(MONTH)
    accrued = col("accrued")
    return (
        report.filter(col(_COUNTRY).isNotNull() & is_reportable_sale())
        .groupBy(*account_keys, MONTH)
        .agg(total(TAX).alias("month_tax"))
        .withColumn("accrued", F.sum("month_tax").over(month_window))
        .withColumn(
            "credit_out", floor_at_zero(F.max(accrued).over(month_window)) - accrued
        )
        .withColumn("credit_in", coalesce_to_zero(lag("credit_out").over(month_window)))
        .withColumn("payable", floor_at_zero(col("month_tax") - col("credit_in")))
        .select(*account_keys, MONTH, "month_tax", "credit_in", "payable", "credit_out")
    )


def tax_by_line_rate(documents: DataFrame) -> DataFrame:
    """Sum the tax on current orders by tax line rate.

    The report attributes all of an order's tax to its first line's rate. `misfiled_tax` is the portion
    that was charged at a different rate.
    """
    group_keys = ["order_month", _COUNTRY, "payment_currency"]
    orders = current_orders(documents, *group_keys, "tax_rate", "tax_lines").filter(
        "order_month is not null"
    )
    tax_lines = orders.select("order_id", *group_keys, "tax_rate", inline("tax_lines"))
    return tax_lines.groupBy(*group_keys, col("rate").alias("line_rate")).agg(
        count("*").alias("tax_lines"),
        count_distinct("order_id").alias("orders"),
        total("tax").alias("line_tax"),
        total("tax", where=coalesce_to_zero("rate") != col("tax_rate")).alias(
            "misfiled_tax"
        ),
    )
