"""Test queries against hand-calculated results for small synthetic datasets, and check their invariants."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.shop import (
    event,
    make_order,
    payment,
    rate,
    refund,
    report_row,
    stored,
    write_tables,
)
from tillbook.operators.report import MONTH
from tillbook.plans.catalog import QUERIES
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import read_reports


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, assigning `orders` sequential IDs from 1."""

    def run_query(name, orders=(), options=None, **tables):
        order_rows = [
            stored(order_id, document) for order_id, document in enumerate(orders, 1)
        ]
        return QUERIES[name](
            spark,
            write_tables(tmp_path, **{"json_orders": order_rows, **tables}),
            **(options or {}),
        )

    return run_query


def timestamp_in_month(month, day=10):
    return f"2025-{month:02d}-{day:02d}T10:00:00"


def make_paid_refund(month, amount, refund_id=1, tax=None):
    return refund(
        refund_id,
        timestamp_in_month(month),
        payment(refund_id, amount),
        taxes=[tax] if tax else [],
    )


def test_tax_credit_is_carried_forward_until_used(run):
    tax_by_month = {
        "202501": 10,
        "202502": -25,
        "202504": 5,
        "202505": 30,
        "202506": -4,
    }
    result = run(
        "tax_credit_carry_forward",
        closed_reports=[
            report_row(1, month, tax=tax) for month, tax in tax_by_month.items()
        ],
    )
    assert collect_sorted_rows(result, MONTH, "credit_in", "payable", "credit_out") == [
        ("202501", 0, 10, 0),
        ("202502", 0, 0, 25),
        ("202504", 25, 0, 20),
        ("202505", 20, 10, 0),
        ("202506", 0, 0, 4),
    ]


def test_tax_payable_minus_closing_credit_equals_total_tax(spark, awkward_tables):
    account_keys = ["shipping_country_code", "payment_currency"]
    by_account = QUERIES["tax_credit_carry_forward"](spark, awkward_tables).groupBy(
        *account_keys
    )
    reports = read_reports(spark, awkward_tables).filter(
        "is_choose_tag = 0 and shipping_country_code is not null"
    )
    net_payable = by_account.agg(F.sum("payable") - max_by("credit_out", MONTH))
    assert collect_sorted_rows(net_payable) == collect_sorted_rows(
        reports.groupBy(*account_keys).sum("shown_tax_presentment")
    )


def test_refund_reserve_applies_historical_cohort_rates_to_open_ages(run):
    august_order = make_order(
        timestamp_in_month(8),
        "200",
        refunds=[
            make_paid_refund(8, "50"),
            make_paid_refund(9, "20"),
            make_paid_refund(10, "10"),
        ],
    )
    september_order = make_order(
        timestamp_in_month(9), "100", refunds=[make_paid_refund(10, "40")]
    )
    result = run(
        "refund_reserve_estimate",
        [august_order, september_order, make_order(timestamp_in_month(10), "1000")],
    )
    # The refund rate is 60/300 at age 1 and 10/200 at age 2.
    expected = [
        ("202508", 2, 0),
        ("202509", 3, pytest.approx(5)),
        ("202510", 4, pytest.approx(250)),
    ]
    assert (
        collect_sorted_rows(result, "order_month", "open_ages", "reserve") == expected
    )


def test_cohorts_accumulate_refunds_by_age(run):
    refunds = [
        make_paid_refund(2, "5"),
        make_paid_refund(5, "20"),
        make_paid_refund(5, "20"),
        refund(2, None, payment(2, "99")),
    ]
    result = run(
        "refund_cohorts",
        [
            make_order(timestamp_in_month(3), refunds=refunds),
            make_order(timestamp_in_month(3)),
        ],
    )
    columns = [
        "age",
        "cohort_gross",
        "refunds",
        "paid",
        "cumulative_paid",
        "cumulative_share",
    ]
    assert collect_sorted_rows(result, *columns) == [
        (-1, 200, 1, 5, 5, 0.025),
        (0, 200, 0, 0, 5, 0.025),
        (2, 200, 2, 40, 45, 0.225),
    ]


def test_restatement_lists_only_changed_amounts_in_closed_months(run):
    events = [
        event(
            1,
            1,
            1,
            make_order(
                refunds=[
                    make_paid_refund(10, "30", tax="5"),
                    make_paid_refund(11, "7", 2),
                ]
            ),
        ),
        event(2, 2, 1),
        event(3, 3, -1),
        event(4, 4, 1, make_order(tags="Choose")),
        event(5, 5, 1, make_order(subtotal="50")),
    ]
    result = run("report_restatement", [make_order()] * 4, order_updates=events)
    assert collect_sorted_rows(
        result,
        "order_id",
        MONTH,
        "gross_before",
        "gross_after",
        "tax_change",
        "net_change",
    ) == [
        (1, "202510", 0, -30, -5, -25),
        (2, "202509", 100, 0, -21, -79),
        (4, "202509", 100, 0, -21, -79),
        (5, "202509", 0, 50, 21, 29),
    ]


def test_growth_uses_lags_of_exactly_one_and_twelve_months(run):
    net_by_month = {
        "202401": 50,
        "202402": -10,
        "202411": 7,
        "202501": 75,
        "202502": 20,
    }
    result = run(
        "year_over_year",
        closed_reports=[
            report_row(1, month, gross=net, tax=0)
            for month, net in net_by_month.items()
        ],
    )
    assert collect_sorted_rows(
        result, MONTH, "net_previous_month", "net_previous_year", "yearly_growth"
    ) == [
        ("202401", None, None, None),
        ("202402", 50, None, None),
        ("202411", None, None, None),
        ("202501", None, 50, 0.5),
        ("202502", 75, -10, None),
    ]


def test_vat_return_separates_corrections_and_counts_each_row_once(run):
    rows = [
        report_row(1, "202504"),
        report_row(2, "202506"),
        report_row(3, "202504", gross=-6, tax=-2, order_date="31/03/2025"),
        report_row(4, "202504", country="US"),
        report_row(5, "202504", is_choose_tag=1),
    ]
    result = run(
        "vat_quarterly_return",
        closed_reports=rows,
        vat_rates=[rate("ES", -1, 9, "0.21"), rate("ES", 10, 99, "0")],
    )
    expected = [("2025Q2", "2025Q1", 1, -4, -2), ("2025Q2", "2025Q2", 2, 18, 2)]
    assert (
        collect_sorted_rows(
            result, "booked_quarter", "sale_quarter", "report_rows", "net", "tax"
        )
        == expected
    )


def test_split_payment_counts_in_full_under_each_gateway(run):
    gateways_by_gross = {
        1: '["card"]',
        2: '["card","card",7]',
        4: '["card","gift"]',
        8: '["card"',
        16: None,
    }
    rows = [
        report_row(1, gross=gross, payment_gateway_names=names)
        for gross, names in gateways_by_gross.items()
    ]
    result = run("gateway_summary", closed_reports=rows)
    expected = [(None, 2, 24, 0, 0), ("card", 2, 3, 1, 4), ("gift", 0, 0, 1, 4)]
    assert (
        collect_sorted_rows(
            result, "gateway", "sole_rows", "sole_gross", "shared_rows", "shared_gross"
        )
        == expected
    )


def test_bridge_separates_duplicate_documents_from_refund_fan_out(run):
    order_with_two_refunds = make_order(
        refunds=[make_paid_refund(9, "10"), make_paid_refund(9, "5", 2)]
    )
    result = run(
        "report_correction_bridge",
        json_orders=[
            stored(1, make_order()),
            stored(1, make_order()),
            stored(2, order_with_two_refunds),
        ],
    )
    expected = [
        ("corrected", 2, 185),
        ("multiplied_refunds", 0, 15),
        ("repeated_documents", -1, -100),
        ("standard", 3, 270),
    ]
    assert collect_sorted_rows(result, "step", "report_rows", "gross") == expected


def test_bridge_steps_sum_to_corrected_totals(spark, awkward_tables):
    bridge = QUERIES["report_correction_bridge"](spark, awkward_tables)
    sums = (F.sum(name).alias(name) for name in ("report_rows", "gross", "tax", "net"))
    step_totals = (
        bridge.filter("step != 'corrected'")
        .groupBy(MONTH, "payment_currency")
        .agg(*sums)
    )
    assert_tables_equal(
        step_totals.filter("report_rows > 0"),
        bridge.filter("step = 'corrected'").drop("step"),
    )


def test_vat_by_zone_is_net_of_refunds_and_keeps_unmatched_orders(run):
    orders = [
        make_order(refunds=[make_paid_refund(10, "30", tax="6")]),
        make_order(postcode="35001", tax="7"),
        make_order(country="CH", tax="0"),
    ]
    result = run(
        "vat_booked_by_zone",
        orders,
        vat_rates=[rate("ES", -1, 99999, "0.21"), rate("ES", 35000, 35999, "0.07")],
    )
    assert collect_sorted_rows(result, MONTH, "zip_ini", "gross", "tax") == [
        ("202509", None, 100, 0),
        ("202509", -1, 100, 21),
        ("202509", 35000, 100, 7),
        ("202510", -1, -30, -6),
    ]


def test_refund_tax_is_summed_per_refund_id_and_null_without_line_items(run):
    refunds = [
        make_paid_refund(9, "9", tax="2"),
        make_paid_refund(9, "9", tax="3"),
        make_paid_refund(9, "9", 2),
        make_paid_refund(10, "9", 3, tax="1"),
    ]
    result = run(
        "same_month_refund_taxes",
        [
            make_order(refunds=refunds),
            make_order(timestamp_in_month(8), refunds=refunds),
        ],
    )
    assert collect_sorted_rows(
        result, "order_id", "refund_id", "listings", "refund_tax"
    ) == [(1, "1", 2, 5), (1, "2", 1, None)]


def test_missing_exchange_rate_is_forward_filled(run):
    def make_gbp_order(month, subtotal, home_subtotal, **overrides):
        price_set = {
            "presentment_money": {"amount": subtotal},
            "shop_money": {"amount": home_subtotal, "currency_code": "EUR"},
        }
        return make_order(
            timestamp_in_month(month),
            presentment_currency="GBP",
            subtotal_price_set=price_set,
            **overrides,
        )

    refunds = [refund(1, timestamp_in_month(5), payment(1, "10", "GBP"))]
    orders = [
        make_gbp_order(1, 10, 0),
        make_gbp_order(2, 100, 110, refunds=refunds),
        make_gbp_order(2, 300, 390),
        make_order(timestamp_in_month(2)),
    ]
    result = run("sales_in_home_currency", orders)
    assert collect_sorted_rows(
        result, MONTH, "gross", "rate_month", "exchange_rate", "home_gross"
    ) == [
        ("202501", 10, None, None, None),
        ("202502", 100, "202502", 1, 100),
        ("202502", 400, "202502", 1.25, 500),
        ("202505", -10, "202502", 1.25, -12.5),
    ]


def test_net_sales_are_allocated_pro_rata_by_line_value(run):
    lines = [
        ("cup", 1, "10"),
        ("cup", 2, 10),
        (None, 1, "10"),
        ("gift", 1, "0"),
        ("pot", "x", "5"),
    ]
    items = [
        dict(zip(("sku", "quantity", "price"), line, strict=True)) for line in lines
    ]
    orders = [
        make_order(tax="20", line_items=items, refunds=[make_paid_refund(10, "8")]),
        make_order(tax="20"),
    ]
    assert collect_sorted_rows(
        run("product_net_sales", orders),
        MONTH,
        "sku",
        "orders",
        "units",
        "sales_net",
        "refund_net",
    ) == [
        ("202509", None, 2, 1, 100, 0),
        ("202509", "cup", 1, 3, 60, 0),
        ("202510", None, 0, 0, 0, -2),
        ("202510", "cup", 0, 0, 0, -6),
    ]


def test_order_is_checked_against_rate_effective_on_order_date(spark, run, location):
    march, june = date(2025, 3, 10), date(2025, 6, 10)
    changes = [
        rate("ES", -1, 99999, "0.5", march, 1),
        rate("ES", -1, 99999, "0.22", march, 2),
        rate("ES", -1, 99999, "23", march, 3),
        rate("ES", 28000, 28999, "0.1", june, 4),
        rate("PT", -1, 99999, "0.23", None, 5),
    ]
    orders = [
        make_order(timestamp_in_month(3, 9)),
        make_order(timestamp_in_month(3)),
        make_order(timestamp_in_month(6)),
        make_order(country="PT"),
        make_order(None),
    ]
    tables = {"vat_rates": [rate("ES", -1, 99999, "0.21")], "vat_rate_changes": changes}
    result = run("vat_rate_on_order_day", orders, {"location": location}, **tables)
    assert collect_sorted_rows(
        result, "order_id", "valid_from", "valid_to", "standard_rate", "rate_differs"
    ) == [
        (1, None, march, Decimal("0.21"), False),
        (2, march, None, Decimal("0.22"), True),
        (3, june, None, Decimal("0.1"), True),
        (4, None, None, None, None),
    ]
    assert StoredTable(spark, f"{location}/history").read().count() == 4
