"""Forecast a month's daily gross sales from earlier reports.

    forecast = orders per day over the last 13 weeks x average order value over the last 52 weeks
               x weekday factor x seasonal factor

The first two terms are computed per currency. The factors are estimated from order counts pooled across
all currencies, which are far less noisy than the sales amounts of a low-volume currency.
"""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillbook.functions.money import coalesce_to_zero, safe_divide, total
from tillbook.functions.periods import checked_month, parse_report_date
from tillbook.operators.report import is_order_row
from tillbook.sources.workspace import materialize

# Lookback windows span whole weeks, so every weekday is weighted equally.
_LEVEL_DAYS = 91
_YEAR_DAYS = 364

# Smoothing pseudocount, added to observed and expected orders to shrink each factor toward 1.
_PRIOR_ORDERS = 20


def forecast_month(report: DataFrame, month: str) -> DataFrame:
    """Return `forecast` and `actual` sales for each day of the month and each currency with prior history."""
    month_start = date(int(checked_month(month)[:4]), int(month[4:]), 1)
    days_in_month = monthrange(month_start.year, month_start.month)[1]
    month_start_col = lit(month_start.isoformat()).cast("date")
    daily_sales = materialize(
        report.filter(is_order_row() & col("payment_currency").isNotNull())
        .groupBy("payment_currency", "order_date")
        .agg(
            count("*").alias("orders"),
            total("gross_presentment_original").alias("sales"),
        )
        .withColumn(
            "day", datediff(parse_report_date(col("order_date")), month_start_col)
        )
    )
    history = daily_sales.filter("day < 0")
    prior_year_offset = (
        month_start.replace(year=month_start.year - 1) - month_start
    ) // timedelta(days=1)
    factors = _seasonal_factors(
        history, range(prior_year_offset, prior_year_offset + days_in_month)
    )

    date_spine = _baseline_levels(history).withColumn(
        "day", explode(sequence(lit(0), lit(days_in_month - 1)))
    )
    return date_spine.join(daily_sales, ["payment_currency", "day"], "left").select(
        "payment_currency",
        date_add(month_start_col, "day").alias("calendar_day"),
        coalesce_to_zero("sales").alias("actual"),
        (col("level") * get(lit(factors), col("day") % 7)).alias("forecast"),
    )


def _count_orders_in(days: range) -> Column:
    """Return an aggregate that counts orders on `days`, given as offsets from the start of the forecast month."""
    day = col("day")
    in_range = day.between(days[0], days[-1]) & ((day - days.start) % days.step == 0)
    return coalesce(F.sum(when(in_range, col("orders"))), lit(0))


def _baseline_levels(history: DataFrame) -> DataFrame:
    """Estimate baseline daily sales per currency from recent history."""
    orders_per_day = _count_orders_in(range(-_LEVEL_DAYS, 0)) / least(
        -F.min("day"), lit(_LEVEL_DAYS)
    )
    avg_order_value = safe_divide(
        total("sales", where=col("day") >= -_YEAR_DAYS),
        _count_orders_in(range(-_YEAR_DAYS, 0)),
    )
    level = greatest(orders_per_day * avg_order_value, lit(0.0))
    return history.groupBy("payment_currency").agg(level.alias("level"))


def _seasonal_factors(history: DataFrame, prior_year_days: range) -> list[float]:
    """Return the product of the weekday and seasonal factors for each of the month's first seven days.

    The seasonal factor compares the same month last year with the weeks preceding it, so it also
    captures the shop's growth. It defaults to 1 if the history doesn't cover that period.
    """
    baseline_days = range(prior_year_days.start - _LEVEL_DAYS, prior_year_days.start)
    weekday_ranges = [range(weekday - _YEAR_DAYS, 0, 7) for weekday in range(7)]
    earliest_day, month_orders, baseline_orders, *weekday_orders = history.agg(
        F.min("day"),
        *map(_count_orders_in, [prior_year_days, baseline_days, *weekday_ranges])
    ).first()

    def smoothed_ratio(observed: float, expected: float) -> float:
        return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)

    has_full_history = earliest_day is not None and earliest_day <= baseline_days.start
    seasonal_factor = (
        smoothed_ratio(
            month_orders, baseline_orders * len(prior_year_days) / len(baseline_days)
        )
        if has_full_history
        else 1.0
    )
    return [
        seasonal_factor * smoothed_ratio(orders, sum(weekday_orders) / 7)
        for orders in weekday_orders
    ]
