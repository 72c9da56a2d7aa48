"""Detect orders whose tax, shipping or refunds are outliers for their market.

These amounts aren't normally distributed: shipping has a few price points, and most orders are refunded
in full or not at all. Baselines therefore use a quantile range rather than a mean and standard deviation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from tillbook.functions.money import coalesce_to_zero
from tillbook.functions.refunds import total_refund_amount
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.operators.skew import null_safe_join, with_running_total
from tillbook.operators.versions import current_orders
from tillbook.sources.workspace import materialize

_MARKET_KEY = ("shipping_country_code", "payment_currency")
_BAND_QUANTILES = {"low": 0.05, "typical": 0.5, "high": 0.95}

# Quantiles are estimated from per-task sketches, with a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Metric:
    """An order metric. `least_width` is the minimum quantile band width used in scoring, even if values barely vary."""

    name: str
    least_width: float


METRICS = (
    Metric("tax_share", 0.05),
    Metric("log_shipping", 1.0),
    Metric("refund_share", 1.0),
)


def compute_order_metrics(documents: DataFrame) -> DataFrame:
    """Compute `METRICS` for current orders with a non-null gross amount."""
    fields = ["order_month", *_MARKET_KEY, "gross", "tax", "shipping"]
    orders = current_orders(documents, *fields, "refunds").filter("gross is not null")
    orders = orders.select(
        "order_id", *fields, total_refund_amount(col("refunds")).alias("paid")
    )
    # Floor the denominator at one currency unit, so refunds on free orders are still flagged.
    denominator = greatest(F.abs("gross").cast("double"), lit(1.0))
    return orders.withColumns(
        {
            "tax_share": coalesce_to_zero("tax") / denominator,
            "log_shipping": signum("shipping") * log1p(F.abs("shipping")),
            "refund_share": col("paid") / denominator,
        }
    )


def compute_market_baselines(orders: DataFrame, min_orders: int) -> DataFrame:
    """Compute quantile bands per market and metric. Markets below `min_orders` fall back to currency-level bands."""

    def estimate_quantile(metric: Metric, name: str) -> Column:
        quantiles = percentile_approx(
            metric.name, list(_BAND_QUANTILES.values()), _PERCENTILE_ACCURACY
        )
        return quantiles[list(_BAND_QUANTILES).index(name)].alias(
            f"{metric.name}_{name}"
        )

    bands = struct(
        *(
            estimate_quantile(metric, name)
            for metric in METRICS
            for name in _BAND_QUANTILES
        )
    )
    market_bands = orders.groupBy(*_MARKET_KEY).agg(
        when(count("*") >= min_orders, bands).alias("own")
    )
    currency_bands = orders.groupBy("payment_currency").agg(bands.alias("shared"))
    joined = null_safe_join(market_bands, currency_bands, ["payment_currency"], "inner")
    return joined.withColumn("bands", coalesce("own", "shared")).select(
        *_MARKET_KEY, "bands.*"
    )


def rank_outliers(
    documents: DataFrame, min_score: float = 0.25, min_orders: int = 30
) -> DataFrame:
    """Return all orders scoring at least `min_score`, with their `review_rank` within each month.

    `score` is the largest distance of any metric outside its quantile band, measured in band widths.
    `reason` names that metric, `observed` is its value and `typical` is the market median.
    """

    def score_metric(metric: Metric) -> Column:
        value = col(metric.name)
        low, median, high = (col(f"{metric.name}_{name}") for name in _BAND_QUANTILES)
        score = greatest(low - value, value - high) / greatest(
            high - low, lit(metric.least_width)
        )
        return struct(
            F.round(score, 4).alias("score"),
            lit(metric.name).alias("reason"),
            F.round(value, 4).alias("observed"),
            F.round(median, 4).alias("typical"),
        )

    orders = materialize(compute_order_metrics(documents))
    with_baselines = null_safe_join(
        orders,
        prepare_lookup_side(compute_market_baselines(orders, min_orders)),
        _MARKET_KEY,
        "inner",
    )
    outliers = (
        with_baselines.withColumn("worst", greatest(*map(score_metric, METRICS)))
        .select(
            "order_id",
            "order_month",
            *_MARKET_KEY,
            "gross",
            "tax",
            "shipping",
            "paid",
            "worst.*",
        )
        .filter(col("score") >= min_score)
        .withColumns({"descending": -col("score"), "one": lit(1)})
    )
    ranked = with_running_total(
        outliers, ["order_month"], ["descending", "order_id"], "one", "review_rank"
    )
    return ranked.drop("descending", "one")
