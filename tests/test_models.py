"""Tests for the ML models, evaluated on holdout months and synthetic data with known ground truth."""

from datetime import date, timedelta
from decimal import Decimal
from math import isfinite
from random import Random

import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows, collect_sql_rows
from tests.shop import (
    make_documents_df,
    make_order,
    payment,
    rate,
    refund,
    report_row,
    shipping_line,
    table,
)
from tillbook.models.refund_risk import RiskModelStore, build_examples
from tillbook.models.sales_forecast import forecast_month
from tillbook.models.unusual_orders import rank_outliers
from tillbook.models.vat_zones import propose_ranges
from tillbook.operators.vat_ranges import find_overlaps_and_gaps
from tillbook.plans import estimates
from tillbook.sources.workspace import materialize


def area_under_roc(predictions):
    positives = predictions.refunded.sum()
    negatives = (1 - predictions.refunded).sum()
    rank_sum = predictions.risk.rank()[predictions.refunded == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_refund_risk_auc_and_calibration_on_holdout_months(
    spark, large_tables, location
):
    predictions = estimates.refund_risk_model(
        spark, large_tables, location=location
    ).toPandas()
    assert area_under_roc(predictions) >= 0.65
    assert predictions.risk.mean() == pytest.approx(
        predictions.refunded.mean(), abs=0.03
    )
    reported_auc = dict(
        collect_sorted_rows(
            RiskModelStore(spark, location).quality.read(),
            "order_month",
            "area_under_roc",
        )
    )
    expected_auc = {
        month: area_under_roc(orders)
        for month, orders in predictions.groupby("order_month")
    }
    assert reported_auc == pytest.approx(expected_auc, abs=0.002)


def test_refund_label_window_is_exactly_sixty_days(spark):
    refund_times = [
        "2025-03-02T10:00:00+09:00",
        "2025-03-02T10:00:00.000001",
        "2024-12-01T10:00:00",
        None,
    ]
    orders_df = make_documents_df(
        spark,
        *(
            make_order("2025-01-01T10:00:00Z", refunds=[refund(1, time)])
            for time in refund_times
        ),
    )
    assert collect_sorted_rows(build_examples(orders_df), "order_id", "refunded") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_saved_model_scores_new_orders_without_label_leakage(spark, location):
    january = "2025-01-10T10:00:00"
    july = "2025-07-10T10:00:00"
    training_orders = [
        make_order(january, country="DE", refunds=[refund(1, january)]),
        make_order(january),
    ] * 20
    holdout_orders = [
        make_order(july, country="DE"),
        make_order(july),
        {"created_at": july, "source_name": "never seen"},
    ]
    model_store = RiskModelStore(spark, location)
    risks = collect_sorted_rows(
        model_store.train_and_score(
            make_documents_df(spark, *holdout_orders, *training_orders), ["202507"]
        ),
        "order_id",
        "risk",
    )
    assert 1 >= risks[0][1] > 0.8 > 0.2 > risks[1][1] >= 0
    assert 0 <= risks[2][1] <= 1

    refunded_df = make_documents_df(
        spark,
        *(document | {"refunds": [refund(1, july)]} for document in holdout_orders),
    )
    assert (
        collect_sorted_rows(
            RiskModelStore(spark, location).score_new(refunded_df), "order_id", "risk"
        )
        == risks
    )


def test_forecast_outperforms_previous_month_mean_baseline(spark, large_tables):
    ((july_mean,),) = collect_sql_rows(
        """SELECT sum(gross_presentment_original) / 31 FROM closed_reports
        WHERE order_date LIKE '%/07/2025' AND payment_currency = 'EUR'""",
        large_tables,
    )
    forecast_df = estimates.daily_sales_forecast(spark, large_tables).where(
        "payment_currency = 'EUR'"
    )
    daily_sales = [
        (float(actual), predicted)
        for actual, predicted in collect_sorted_rows(forecast_df, "actual", "forecast")
    ]
    assert len(daily_sales) == 31
    assert sum(abs(actual - predicted) for actual, predicted in daily_sales) < sum(
        abs(day[0] - july_mean) for day in daily_sales
    )


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    def build_forecast(days):
        rows = (
            report_row(1, f"{day:%Y%m}", day=day.day)
            for day in days
            for _ in range(5 if day.weekday() else 15)
        )
        return forecast_month(table(spark, "closed_reports", rows), "202508")

    dates = [date(2025, 8, 31) - timedelta(days=offset) for offset in range(500)]
    with_actuals_df = build_forecast(dates)
    without_actuals_df = build_forecast(dates[31:])
    assert_tables_equal(
        with_actuals_df.drop("actual"), without_actuals_df.drop("actual")
    )
    assert set(collect_sorted_rows(without_actuals_df, "actual")) == {(0,)}
    for actual, predicted in collect_sorted_rows(with_actuals_df, "actual", "forecast"):
        assert predicted == pytest.approx(float(actual), rel=0.1)


def test_outliers_are_ranked_relative_to_their_market(spark):
    rng = Random(2)

    def make_sale(country="ES", tax_share=0.17, shipping=5, **extra_fields):
        subtotal = rng.randint(50, 300)
        tax = f"{(subtotal + shipping) * tax_share:.2f}"
        lines = [shipping_line(shipping)]
        return make_order(
            subtotal=subtotal,
            tax=tax,
            country=country,
            shipping_lines=lines,
            **extra_fields,
        )

    over_refunded = make_sale(refunds=[refund(1, None, payment(1, "30000"))])
    normal_orders = [make_sale(shipping=rng.choice([0, 5, 9])) for _ in range(100)] + [
        make_sale("CH", 0) for _ in range(100)
    ]
    ranked_df = rank_outliers(
        make_documents_df(
            spark,
            over_refunded,
            make_sale(tax_share=0),
            make_sale(shipping=900),
            *normal_orders,
        )
    )
    outliers = collect_sorted_rows(ranked_df, "review_rank", "order_id", "reason")
    assert outliers == [
        (1, 1, "refund_share"),
        (2, 2, "tax_share"),
        (3, 3, "log_shipping"),
    ]


def test_identical_extreme_orders_are_not_outliers(spark):
    over_refunded = make_order(refunds=[refund(1, None, payment(1, "5000"))])
    assert rank_outliers(make_documents_df(spark, *[over_refunded] * 40)).isEmpty()


@pytest.mark.usefixtures("in_several_partitions")
def test_zone_inference_handles_long_and_missing_postcodes_and_sales_tax(spark):
    def make_portuguese_order(code):
        return make_order(
            country="PT",
            postcode=f"9000-{code:03d}",
            rates=[0.16 if 60 <= code <= 99 else 0.23],
        )

    other_orders = [make_order(country="IE", postcode=None)] * 50 + [
        make_order(country="US", rates=[0.08])
    ] * 5
    rates_df = table(spark, "vat_rates", [rate("PT", -1, 999999999, "0.23")])
    zones_df = propose_ranges(
        make_documents_df(
            spark, *map(make_portuguese_order, range(160)), *other_orders
        ),
        rates_df,
    )
    assert collect_sorted_rows(
        zones_df, "shipping_country_code", "zip_ini", "zip_fin", "finding", "orders"
    ) == [
        ("IE", -1, 999999999, "new_country", 50),
        ("PT", -1, 9000059, "confirmed", 60),
        ("PT", 9000060, 9000099, "other_rate", 40),
        ("PT", 9000100, 999999999, "confirmed", 60),
        ("US", -1, 999999999, "sales_tax", 5),
    ]


@pytest.mark.usefixtures("in_several_partitions")
def test_zones_are_recovered_from_noisy_orders(spark):
    rng = Random(4)

    def make_noisy_order(country, postcode):
        true_rate = 0.07 if 35000 <= postcode <= 37999 else 0.21
        return make_order(
            country=country,
            postcode=str(postcode),
            rates=[0.1 if rng.random() < 0.03 else true_rate],
        )

    orders_df = make_documents_df(
        spark,
        *(
            make_noisy_order(country, code)
            for country in ("ES", "GB")
            for code in range(7, 60000, 53)
        ),
    )
    zones_df = propose_ranges(
        orders_df, table(spark, "vat_rates", [rate("ES", -1, 49999, "0.21")])
    )
    standard_rate = Decimal("0.21")
    reduced_rate = Decimal("0.07")
    assert collect_sorted_rows(
        zones_df,
        "shipping_country_code",
        "zip_ini",
        "zip_fin",
        "standard_rate",
        "finding",
    ) == [
        ("ES", -1, 34999, standard_rate, "confirmed"),
        ("ES", 35000, 37999, reduced_rate, "other_rate"),
        ("ES", 38000, 49999, standard_rate, "confirmed"),
        ("ES", 50000, 999999999, standard_rate, "fills_gap"),
        ("GB", -1, 34999, standard_rate, "new_country"),
        ("GB", 35000, 37999, reduced_rate, "new_country"),
        ("GB", 38000, 999999999, standard_rate, "new_country"),
    ]


def test_zones_inferred_from_sample_data_agree_with_vat_rates_table(
    spark, large_tables
):
    zones_df = materialize(estimates.vat_zones_from_orders(spark, large_tables))
    order_counts = dict(collect_sorted_rows(zones_df.groupBy("finding").sum("orders")))
    assert order_counts.get("other_rate", 0) < order_counts["confirmed"] / 50
    assert order_counts["new_country"] > 0
    assert find_overlaps_and_gaps(zones_df).where("finding = 'overlap'").isEmpty()


@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (estimates.refund_risk_model, "risk"),
        (estimates.daily_sales_forecast, "forecast"),
        (estimates.unusual_order_scores, "score"),
        (estimates.vat_zones_from_orders, "agreement"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, query, figure
):
    metric_rows = collect_sorted_rows(query(spark, awkward_tables), figure)
    assert metric_rows
    assert all(isfinite(value) and value >= 0 for (value,) in metric_rows)
    assert query(spark, empty_tables).isEmpty()
