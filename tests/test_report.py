"""Tests for the monthly report and its summary, using hand-calculated expected values."""

from decimal import Decimal
from itertools import product
from random import Random

import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.shop import (
    make_documents_df,
    make_order,
    payment,
    refund,
    report_row,
    shipping_line,
    stored,
    table,
)
from tillbook.jobs.reports import ReportStore
from tillbook.operators import netting, report, summaries
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import GROSS, NET, REPORT_FIELDS, REPORT_TYPES, TAX
from tillbook.operators.versions import current_orders
from tillbook.sources.tables import read_documents
from tillbook.sources.workspace import materialize

AUGUST = "2025-08-30T22:00:00-04:00"
OCTOBER = "2025-10-02T09:00:00+02:00"


def day(day_of_month):
    return f"2025-09-{day_of_month:02d}T10:00:00+02:00"


TWO_REFUNDS = [
    refund(1, day(7), payment(1, "10.00"), taxes=["2.00"]),
    refund(2, day(9), payment(2, "5.00")),
]

# Each case is a document and its expected September rows: tax rate, reported gross, tax and net, refund day and amount.
CASES = {
    "plain": (
        make_order(
            day(10), "100.00", "17.36", shipping_lines=[shipping_line("6.00", "4.90")]
        ),
        ["0.21 104.90 17.36 87.54 - -"],
    ),
    "sales tax on top, in the month as written": (
        make_order(
            "2025-09-30T23:30:00-04:00", "50.00", "4.44", "US", rates=[0.08875, 0.01]
        ),
        ["0.08875 54.44 4.44 50.00 - -"],
    ),
    "a full refund clears the rate": (
        make_order(
            day(5),
            "40.00",
            "6.94",
            refunds=[refund(1, day(20), payment(1, "40.00"), taxes=["6.94"])],
        ),
        ["0 0 0 0 20 -40.00"],
    ),
    "two refunds count each other twice": (
        make_order(day(6), refunds=TWO_REFUNDS),
        ["0.21 70.00 17.00 53.00 9 -30.00"],
    ),
    "another currency gives back tax only": (
        make_order(
            day(6),
            refunds=[refund(1, day(8), payment(1, "10.00", "GBP"), taxes=["1.50"])],
        ),
        ["0.21 100.00 19.50 80.50 - -"],
    ),
    "a failed payment counts, and without an id it isn't shown": (
        make_order(
            day(7),
            refunds=[refund(1, day(8), payment(None, "10.00", status="failure"))],
        ),
        ["0.21 90.00 21.00 69.00 - -"],
    ),
    "too large a refund stops at zero": (
        make_order(
            day(8), "10.00", "1.74", refunds=[refund(1, day(11), payment(1, "12.00"))]
        ),
        ["0 0 0 0 11 -12.00"],
    ),
    "no subtotal": (
        make_order(day(12), None, "5.00", shipping_lines=[shipping_line("3.00")]),
        ["0 0 0 0 - -"],
    ),
    "later and undated refunds are ignored": (
        make_order(
            day(14),
            refunds=[
                refund(1, OCTOBER, payment(1, "25.00")),
                refund(2, None, payment(2, "1.00")),
            ],
        ),
        ["0.21 100.00 21.00 79.00 - -"],
    ),
    "refunds on an earlier order": (
        make_order(
            AUGUST,
            refunds=[
                refund(1, day(3), payment(1, "10.00"), taxes=["1.00", "0.74"]),
                refund(2, day(4)),
            ],
        ),
        ["0.21 -10.00 -1.74 -8.26 3 -", "0.21 0 0 0 4 -"],
    ),
    "a refund of tax alone, before its order": (
        make_order(OCTOBER, refunds=[refund(1, day(30), taxes=["0.60"])]),
        ["0.21 0 0 0.60 30 -"],
    ),
    "September only in UTC": (make_order("2025-08-31T23:30:00-04:00"), []),
    "a refund on an undated order": (
        make_order(None, refunds=[refund(1, day(3), payment(1, "10.00"))]),
        [],
    ),
}


def figures(row):
    refund_day = row.same_month_refund_date and int(row.same_month_refund_date[:2])
    return [
        row.tax_rate,
        row[GROSS],
        row[TAX],
        row[NET],
        refund_day,
        row.same_month_refund_amount_presentment,
    ]


def numbers(line):
    return [None if token == "-" else Decimal(token) for token in line.split()]


def build_september_report(spark, location, documents_df, mode=ReportMode.STANDARD):
    store = ReportStore(spark, location)
    store.build(documents_df, ["202509"], mode)
    return store.in_reading_order("202509").collect()


@pytest.fixture(scope="module")
def report_of_cases(spark, tmp_path_factory):
    documents_df = make_documents_df(
        spark, *(document for document, _ in CASES.values())
    )
    return build_september_report(
        spark, str(tmp_path_factory.mktemp("cases")), documents_df
    )


@pytest.mark.parametrize(("order_id", "case"), list(enumerate(CASES, 1)))
def test_report_values_match_expected(report_of_cases, order_id, case):
    assert [
        figures(row) for row in report_of_cases if row.order_id == order_id
    ] == list(map(numbers, CASES[case][1]))


def test_report_is_sorted_by_day_of_month_with_unrefunded_orders_first(report_of_cases):
    assert [row.order_id for row in report_of_cases] == [
        11,
        3,
        5,
        4,
        6,
        7,
        1,
        8,
        9,
        10,
        10,
        2,
    ]
    assert tuple(report_of_cases[0].asDict()) == tuple(REPORT_TYPES)


def test_duplicate_orders_share_refunds_except_in_corrected_mode(spark, location):
    duplicates_df = table(
        spark, "json_orders", [stored(1, make_order(refunds=TWO_REFUNDS))] * 2
    )
    assert (
        list(map(figures, build_september_report(spark, location, duplicates_df)))
        == [numbers("0.21 40 5 35 9 -60")] * 2
    )
    corrected_rows = build_september_report(
        spark, location, duplicates_df, ReportMode.CORRECTED
    )
    assert list(map(figures, corrected_rows)) == [numbers("0.21 85 19 66 9 -15")]
    assert tuple(corrected_rows[0].asDict()) == tuple(REPORT_TYPES)


@pytest.mark.usefixtures("in_several_partitions")
def test_corrected_report_excludes_order_whose_latest_version_is_in_another_month(
    spark, location
):
    rows = [
        stored(1, make_order()),
        stored(1, make_order(AUGUST), loaded=1),
        stored(2, make_order()),
        stored(2, "{", loaded=1),
    ]
    corrected_rows = build_september_report(
        spark, location, table(spark, "json_orders", rows), ReportMode.CORRECTED
    )
    assert [row.order_id for row in corrected_rows] == [2]


def test_netting_matches_per_order_cross_join_of_payments_and_refunds(spark):
    rng, rows, expected = Random(5), [], []
    for order_id in range(60):
        amounts, tax_by_refund = [], {}
        for _ in range(rng.randint(1, 3)):
            refunds = []
            for _ in range(rng.randint(0, 3)):
                refund_key = rng.choice([None, 1, 2]), day(rng.randint(1, 2))
                payment_amounts, tax = rng.choices(
                    range(-2, 9), k=rng.randint(0, 2)
                ), rng.randint(0, 3)
                refunds.append(
                    refund(
                        *refund_key,
                        *(payment(1, amount) for amount in payment_amounts),
                        taxes=[tax],
                    )
                )
                amounts += payment_amounts
                tax_by_refund[refund_key] = tax_by_refund.get(refund_key, 0) + tax
            rows.append(stored(order_id, make_order(refunds=refunds)))
        pairs = list(product(amounts or [0], tax_by_refund.values() or [0]))
        expected.append(
            (order_id, sum(amount for amount, _ in pairs), sum(tax for _, tax in pairs))
        )
    totals_df = netting.netted_totals(table(spark, "json_orders", rows), "202509")
    assert (
        collect_sorted_rows(totals_df, "order_id", "refund_amount", "refund_tax")
        == expected
    )


def test_per_document_booking_matches_pooled_booking_for_deduplicated_orders(
    spark, awkward_tables
):
    orders_df = materialize(
        current_orders(read_documents(spark, awkward_tables), *REPORT_FIELDS)
    )
    assert_tables_equal(
        report.report_rows(report.book_per_document(orders_df)),
        report.report_rows(report.book_pooled(orders_df)),
    )


def test_minor_markets_share_a_label_and_are_merged_only_when_requested(spark):
    markets = [("CH", 10), ("SE", 20), ("CH", 30), ("ES", 40), (None, 50)]
    rows = [report_row(1, country=country, gross=gross) for country, gross in markets]
    reports_df = table(
        spark,
        "closed_reports",
        [*rows, report_row(2, is_choose_tag=1), report_row(3, "202502")],
    )

    def collect_gross_by_label(merge_minor_markets):
        return collect_sorted_rows(
            summaries.sales_by_market(reports_df, ["202501"], merge_minor_markets),
            "shipping_country_code",
            "gross",
        )

    assert collect_gross_by_label(False) == [
        (None, 50),
        ("ES", 40),
        ("XX", 20),
        ("XX", 40),
    ]
    assert collect_gross_by_label(True) == [(None, 50), ("ES", 40), ("XX", 60)]
