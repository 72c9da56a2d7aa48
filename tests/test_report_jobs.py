"""Tests that the jobs that write reports are idempotent and can be interrupted at any point."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    collect_sql_rows,
)
from tests.shop import (
    to_json_text,
    make_documents_df,
    event,
    make_order,
    payment,
    refund,
    report_row,
    table,
)
from tillbook.jobs.close import ValidatedMonthlyClose
from tillbook.jobs.consolidate import consolidate
from tillbook.jobs.export import ReportExporter
from tillbook.jobs.refresh import IncrementalReportStore
from tillbook.jobs.reports import ReportStore
from tillbook.jobs.typed_orders import TypedOrderStore
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import GROSS, MONTH, REPORT_TYPES
from tillbook.plans import reports
from tillbook.plans.expected import prepend_shared_ctes
from tillbook.sources.tables import read_documents, read_reports


def timestamp_in_month(month):
    return f"2025-{month:02d}-10T10:00:00Z"


def make_refunds_in_month(month):
    return [refund(1, timestamp_in_month(month), payment(1, "30"))]


def test_rebuild_overwrites_only_the_target_month(spark, location):
    store = ReportStore(spark, location)
    store.build(
        make_documents_df(
            spark, make_order(timestamp_in_month(8)), make_order(timestamp_in_month(9))
        ),
        ["202508", "202509"],
    )
    store.build(
        make_documents_df(
            spark,
            make_order(timestamp_in_month(8), "1"),
            make_order(timestamp_in_month(9), "2"),
        ),
        ["202509"],
    )
    assert collect_sorted_rows(store.table.read(), MONTH, GROSS) == [
        ("202508", 100),
        ("202509", 2),
    ]
    store.build(make_documents_df(spark), ["202509"])
    assert collect_sorted_rows(store.table.read(), MONTH, GROSS) == [("202508", 100)]


# Invalid documents that belong, or might belong, in the September report. The first is deliberately truncated.
PROBLEM_CASES = [
    ("unusable", to_json_text(make_order())[:-9]),
    ("no_order_time", make_order("2025-02-30T10:00:00")),
    ("no_order_time", {"refunds": make_refunds_in_month(3)}),
    ("unreadable_number", make_order(subtotal="12,50")),
    ("not_a_list", make_order(timestamp_in_month(3), refunds={})),
    (
        "inner_not_a_list",
        make_order(
            refunds=[{"created_at": timestamp_in_month(9), "transactions": None}]
        ),
    ),
    (
        "undated_refund",
        make_order(timestamp_in_month(3), refunds=[refund(1, "pending")]),
    ),
    ("undated_refund", make_order(timestamp_in_month(8), refunds=[{"id": 1}])),
]


@pytest.mark.parametrize("way", [*ReportMode, "from typed orders", "backfill"])
def test_build_records_data_quality_problems(spark, location, way):
    documents_df = make_documents_df(
        spark,
        *(document for _, document in PROBLEM_CASES),
        make_order(),
        make_order(timestamp_in_month(3), "12,50"),
    )
    store = ReportStore(spark, location)
    typed_store = TypedOrderStore(spark, f"{location}/typed")
    if way == "backfill":
        store.backfill(documents_df, mode=ReportMode.CORRECTED)
    elif way == "from typed orders":
        typed_store.load(documents_df)
        store.build(typed_store.booked_in(["202509"]), ["202509"])
    else:
        store.build(documents_df, ["202509"], way)
    problems = collect_sorted_rows(
        store.problems.read(["202509"]), "order_id", "problem"
    )
    assert problems == [
        (order_id, problem) for order_id, (problem, _) in enumerate(PROBLEM_CASES, 1)
    ]
    assert collect_sorted_rows(store.table.read(["202509"]), "order_id") == [
        (4,),
        (6,),
        (9,),
    ]


def test_build_records_every_sample_document_with_undetermined_months(
    spark, sample_tables, location
):
    reports.monthly_report(spark, sample_tables, location=location)
    problem_counts = dict(
        collect_sorted_rows(
            ReportStore(spark, location).problems.read().groupBy("problem").count()
        )
    )
    problem_types = ["unusable", "no_order_time", "not_a_list", "undated_refund"]
    count_exprs = ", ".join(f"count_if({name})" for name in problem_types)
    (expected,) = collect_sql_rows(
        f"-- uses: defects\nSELECT {count_exprs} FROM defects", sample_tables
    )
    assert tuple(map(problem_counts.get, problem_types)) == expected


def test_build_preserves_problems_recorded_for_other_months(spark, location):
    store = ReportStore(spark, location)
    documents_df = make_documents_df(
        spark,
        make_order(timestamp_in_month(8), "1,5"),
        make_order(timestamp_in_month(9), "2,5"),
    )
    for month in ("202509", "202508"):
        store.build(documents_df, [month])
    assert collect_sorted_rows(store.problems.read(), MONTH, "order_id") == [
        ("202508", 1),
        ("202509", 2),
    ]


def test_strict_month_close_in_corrected_mode_is_queryable_by_table_name(
    spark, tmp_path, location
):
    wholesale_order = shop.stored(
        1, make_order(country="CH", tags="B2B", refunds=make_refunds_in_month(9) * 2)
    )
    closed_rows = [report_row(2, tags="b2b"), report_row(3, tags="staff")]
    data_dir = shop.write_tables(
        tmp_path, json_orders=[wholesale_order] * 2, closed_reports=closed_rows
    )
    breakdown_options = {
        "channel_words": ["b2b"],
        "excluded_word": "staff",
        "main_markets": ["CH"],
    }
    summary_df = reports.month_close_run(
        spark,
        data_dir,
        mode=ReportMode.CORRECTED,
        strict=True,
        table_name="closed_sales",
        location=location,
        **breakdown_options,
    )
    expected = [("202501", "XX", 1, 10), ("202509", "CH", 1, 70)]
    assert (
        collect_sorted_rows(
            summary_df, MONTH, "shipping_country_code", "is_b2b_tag", "gross"
        )
        == expected
    )
    assert collect_sorted_rows(
        spark.sql(f"SELECT order_id, {GROSS} FROM closed_sales")
    ) == [(1, 70), (2, 10), (3, 10)]


def test_validated_close_quarantines_invalid_orders_and_their_older_versions(
    spark, location
):
    monthly_close = ValidatedMonthlyClose(spark, location, "checked_sales")
    published_sql = f"SELECT order_id, {MONTH}, {GROSS} FROM checked_sales"
    rows = [
        shop.stored(
            1, make_order(timestamp_in_month(8), refunds=make_refunds_in_month(9))
        ),
        shop.stored(1, None, loaded=1),
        shop.stored(2, make_order()),
        shop.stored(2, make_order(subtotal="1,5", tax_lines={}), loaded=1),
        shop.stored(3, make_order(timestamp_in_month(1), refunds=[refund(1, None)])),
    ]
    monthly_close.publish(table(spark, "json_orders", rows), ["202508", "202509"])
    expected_defects = [
        (1, ["unusable"]),
        (2, ["unreadable_number", "not_a_list"]),
        (3, ["undated_refund"]),
    ]
    assert (
        collect_sorted_rows(monthly_close.held_back.read(), "order_id", "defects")
        == expected_defects
    )
    with pytest.raises(ValueError, match="undated_refund"):
        monthly_close.publish(
            table(spark, "json_orders", rows[-1:]), ["202509"], strict=True
        )
    assert collect_sorted_rows(spark.sql(published_sql)) == [
        (1, "202508", 100),
        (1, "202509", -30),
    ]

    monthly_close.publish(
        make_documents_df(spark, make_order(subtotal="5")), ["202509"], strict=True
    )
    assert collect_sorted_rows(spark.sql(published_sql)) == [
        (1, "202508", 100),
        (1, "202509", 5),
    ]
    assert spark.table("checked_sales").dtypes == list(REPORT_TYPES.items())


def test_failed_strict_build_leaves_month_unchanged(spark, location):
    store = ReportStore(spark, location)
    store.build(make_documents_df(spark, make_order()), ["202509"], strict=True)
    with pytest.raises(ValueError, match="unreadable_number"):
        store.build(
            make_documents_df(spark, make_order(subtotal="12,50")),
            ["202509"],
            strict=True,
        )
    assert collect_sorted_rows(store.table.read(), GROSS) == [(100,)]


def test_interrupted_backfill_resumes_with_missing_months(
    spark, location, awkward_tables, stopped_after
):
    store = ReportStore(spark, location)
    documents_df = read_documents(spark, awkward_tables)
    with stopped_after(4):
        store.backfill(documents_df, months_per_step=3)
    completed_months = store.table.parts()
    completed_paths = store.table.paths()
    assert len(completed_months) == 3

    unreadable_df = documents_df.withColumn(
        "raw_json",
        raise_error("a resumed run must not read the documents").cast("string"),
    )
    assert not set(store.backfill(unreadable_df)) & set(completed_months)
    assert store.table.paths(completed_months) == completed_paths
    all_months_sql = prepend_shared_ctes(
        "-- uses: standard_report\nFROM standard_report"
    )
    assert_tables_equal(store.table.read(), run_sql(all_months_sql, awkward_tables))


def test_backfill_respects_month_range_and_quarantines_undated_records(spark, location):
    undated_documents = [
        None,
        make_order(None, refunds=make_refunds_in_month(4)),
        make_order(timestamp_in_month(3), refunds=[refund(1, None)]),
    ]
    documents_df = make_documents_df(
        spark,
        *undated_documents,
        make_order(timestamp_in_month(1), refunds=make_refunds_in_month(2)),
        make_order(timestamp_in_month(7)),
    )
    store = ReportStore(spark, location)
    assert store.backfill(documents_df, "202502", "202506") == ["202502", "202503"]
    assert collect_sorted_rows(store.table.read(), MONTH, GROSS) == [
        ("202502", -30),
        ("202503", 100),
    ]
    expected_reasons = [
        (1, "unusable"),
        (2, "refund_of_undated_order"),
        (2, "undated_order"),
        (3, "undated_refund"),
    ]
    assert (
        collect_sorted_rows(store.set_aside.read(), "order_id", "reason")
        == expected_reasons
    )


def test_backfill_step_reads_only_its_own_month_partition(spark, location, monkeypatch):
    store = ReportStore(spark, location)
    partitions_read = {}

    def record_input_partitions(df, months):
        partitions_read[months[0]] = {
            Path(file).parent.name for file in df.inputFiles() if "/backfill/" in file
        }

    monkeypatch.setattr(store.table, "replace", record_input_partitions)
    store.backfill(
        make_documents_df(
            spark,
            make_order(timestamp_in_month(1), refunds=make_refunds_in_month(2)),
            make_order(timestamp_in_month(3)),
        ),
        months_per_step=1,
    )
    assert partitions_read == {
        month: {f"part={month}"} for month in ("202501", "202502", "202503")
    }


def test_backfill_reads_corrected_documents_after_validation_failure(spark, location):
    store = ReportStore(spark, location)
    with pytest.raises(ValueError, match="unreadable_number"):
        store.backfill(
            make_documents_df(spark, make_order(subtotal="1,5")), strict=True
        )
    store.backfill(make_documents_df(spark, make_order(subtotal="1.5")), strict=True)
    assert collect_sorted_rows(store.table.read(), GROSS) == [(1.5,)]


def test_month_close_is_idempotent_across_interruptions_and_reruns(
    spark, location, awkward_tables, stopped_after
):
    for commit_count in range(3):
        with stopped_after(commit_count):
            reports.month_close_run(spark, awkward_tables, location=location)
    for _ in range(2):
        summary_df = reports.month_close_run(spark, awkward_tables, location=location)
        assert_matches_sql(summary_df, reports.month_close_run, awkward_tables)


def test_refresh_rewrites_only_months_affected_by_changed_orders(
    spark, location, stopped_after
):
    store = IncrementalReportStore(spark, location)
    store.start(
        make_documents_df(
            spark,
            make_order(timestamp_in_month(1)),
            make_order(timestamp_in_month(2), refunds=make_refunds_in_month(3)),
            make_order(timestamp_in_month(4)),
        )
    )
    january_paths = store.table.paths(["202501"])
    changes = [
        event(1, 1, -1),
        event(
            2, 2, 1, make_order(timestamp_in_month(2), refunds=make_refunds_in_month(5))
        ),
        event(3, 3, 2),
    ]
    updates_df = table(spark, "order_updates", changes)

    with stopped_after(0):
        store.refresh(updates_df)
    assert store.refresh(updates_df) == ["202502", "202503", "202504", "202505"]
    assert store.table.paths(["202501"]) == january_paths
    assert collect_sorted_rows(store.table.read(), MONTH, GROSS) == [
        ("202501", 100),
        ("202502", 100),
        ("202505", -30),
    ]

    stale_event = event(4, 3, 1, make_order(timestamp_in_month(4)))
    assert store.refresh(table(spark, "order_updates", [*changes, stale_event])) == []


def test_interrupted_refresh_leaves_no_stale_rows_after_a_different_batch(
    spark, location, stopped_after
):
    store = IncrementalReportStore(spark, location)
    store.start(make_documents_df(spark, make_order(timestamp_in_month(1))))
    with stopped_after(2):
        store.refresh(
            table(
                spark,
                "order_updates",
                [event(1, 1, 1, make_order(timestamp_in_month(2)))],
            )
        )
    store.refresh(
        table(
            spark, "order_updates", [event(2, 1, 2, make_order(timestamp_in_month(3)))]
        )
    )
    assert collect_sorted_rows(store.table.read(), MONTH) == [("202503",)]


def test_refresh_is_idempotent_when_interrupted_after_rewrite(
    spark, location, awkward_tables, stopped_after
):
    query = reports.report_incremental_refresh
    with stopped_after(4):
        query(spark, awkward_tables, location=location)
    assert_matches_sql(
        query(spark, awkward_tables, location=location), query, awkward_tables
    )


def test_csv_export_round_trips_report_rows(spark, location, awkward_tables):
    exporter = ReportExporter(spark, location, rows_per_file=20)
    reports_df = read_reports(spark, awkward_tables)
    exporter.replace(table(spark, "closed_reports", [report_row(1, "202001")]))
    exporter.replace(reports_df)
    assert_tables_equal(exporter.read(), reports_df)

    (partition_dir,) = exporter.paths(["202501"])
    sort_keys = []
    for file in sorted(Path(partition_dir).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records = list(csv.DictReader(csv_file))
        assert len(records) <= 20
        sort_keys += [
            (row["order_date"], row["same_month_refund_date"], int(row["order_id"]))
            for row in records
        ]
    assert sort_keys == sorted(sort_keys)
    numbered_df = exporter.numbered_lines("order_id").filter(f"{MONTH} = '202501'")
    assert collect_sorted_rows(numbered_df, "line_number", "order_id") == list(
        enumerate((key[2] for key in sort_keys), 1)
    )


@pytest.mark.usefixtures("in_several_partitions")
def test_export_distributes_duplicate_rows_across_tasks(spark, location):
    exporter = ReportExporter(spark, location)
    exporter.replace(
        table(spark, "closed_reports", [report_row(1)] * 400).repartition(4)
    )
    assert len(exporter.read().inputFiles()) >= 3
    assert collect_sorted_rows(exporter.numbered_lines(), "line_number") == [
        (line_number,) for line_number in range(1, 401)
    ]


@pytest.fixture
def write_month(tmp_path):
    def write(month, rows, prefix="sales"):
        rows = (
            shop.make_arrow_table("closed_reports", rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_to_dataset(rows, tmp_path / f"{prefix}_{month}")

    return write


def test_consolidation_resumes_after_interruption(
    spark, tmp_path, location, write_month, stopped_after
):
    rows_by_month = {
        month: [report_row(1, month)] * 2 + [report_row(2, month)]
        for month in ("202501", "202502", "202503")
    }
    for month, rows in rows_by_month.items():
        write_month(month, rows)
    write_month("202504", [report_row(3, "202504")], prefix="drafts")

    with stopped_after(2):
        consolidate(spark, str(tmp_path), "sales", location, months_per_step=1)
    for _ in range(2):
        consolidated_table = consolidate(spark, str(tmp_path), "sales", location)
        assert_tables_equal(
            consolidated_table.read(),
            shop.make_arrow_table("closed_reports", sum(rows_by_month.values(), [])),
        )


def test_consolidation_returns_control_totals(spark, tmp_path, write_month):
    refund_row = report_row(2, gross=-4, tax=-1, shipping_presentment_original=None)
    write_month("202501", [report_row(1), report_row(1), refund_row])
    write_month("202502", [report_row(3, "202502", payment_currency=None)])
    totals_df = reports.consolidate_monthly_tables(spark, str(tmp_path))
    assert collect_sorted_rows(totals_df) == [
        ("202501", "EUR", 3, 1, 2, 16, 1, 15),
        ("202502", None, 1, 0, 1, 10, 1, 9),
    ]


def test_consolidation_rejects_table_with_rows_from_another_month(
    spark, tmp_path, location, write_month
):
    write_month("202501", [report_row(1, "202501"), report_row(2, "202502")])
    write_month("202502", [report_row(3, "202502")])
    with pytest.raises(ValueError, match="control totals"):
        consolidate(spark, str(tmp_path), "sales", location)


def test_consolidation_rejects_schema_mismatch(spark, tmp_path, location, write_month):
    write_month(
        "202501",
        shop.make_arrow_table("closed_reports", [report_row(1)]).drop_columns("tags"),
    )
    with pytest.raises(ValueError, match="lacks.*tags"):
        consolidate(spark, str(tmp_path), "sales", location)
