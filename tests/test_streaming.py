"""Test that streaming jobs produce the same tables regardless of batching, event order and restarts.

The malformed JSON samples are synthetic and intentionally corrupted.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_tables_equal, collect_sorted_rows
from tests.shop import (
    make_arrow_table,
    to_json_text,
    event,
    make_order,
    payment,
    rate,
    refund,
    table,
)
from tillbook.plans.catalog import QUERIES
from tillbook.plans.defaults import CLOSED_THROUGH
from tillbook.plans.feed import ingest_document_files
from tillbook.sources import keyed
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import read_documents, read_rates, table_path
from tillbook.streaming.consumer import read_feed_stream
from tillbook.streaming.ingest import DocumentIngest
from tillbook.streaming.monitors import FeedHealth, VatAlerts
from tillbook.streaming.orders import CurrentOrders, MonthlyTotals
from tillbook.streaming.refunds import ClosedMonthRefunds, RefundTransactions


def closed_month_refunds(spark, location, data_dir):
    job = ClosedMonthRefunds(spark, location, CLOSED_THROUGH)
    job.remember(read_documents(spark, data_dir))
    return job


JOBS = {
    "stream_current_orders": lambda spark, location, _: CurrentOrders(spark, location),
    "stream_monthly_totals": lambda spark, location, _: MonthlyTotals(spark, location),
    "stream_refund_transactions": lambda spark, location, _: RefundTransactions(
        spark, location
    ),
    "stream_feed_hourly": lambda spark, location, _: FeedHealth(spark, location),
    "stream_vat_alerts": lambda spark, location, data_dir: VatAlerts(
        spark, location, read_rates(spark, data_dir)
    ),
    "stream_closed_month_refunds": closed_month_refunds,
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def write_event_batch(inbox, events):
    pq.write_table(
        make_arrow_table("order_updates", events),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_after_restart_with_shuffled_overlapping_batches(
    spark, location, inbox, awkward_tables, stopped_after, monkeypatch, name
):
    monkeypatch.setattr(keyed, "NUMBERS_PER_PART", 100)
    events = pq.read_table(table_path(awkward_tables, "order_updates")).to_pylist()
    Random(3).shuffle(events)
    for batch in (events[:200], events[150:350], events[300:]):
        write_event_batch(inbox, batch)

    def read_stream():
        return read_feed_stream(spark, str(inbox), files_per_batch=1)

    job = JOBS[name](spark, location, awkward_tables)
    # Interrupt multi-table jobs before the last write of the second batch, and other jobs before a later batch.
    with stopped_after(
        {CurrentOrders: 5, MonthlyTotals: 3, FeedHealth: 3}.get(type(job), 2)
    ):
        job.catch_up(read_stream())
    result = JOBS[name](spark, location, awkward_tables).catch_up(read_stream())
    assert_matches_sql(result, QUERIES[name], awkward_tables)
    persisted = spark.read.parquet(
        *(job.totals if isinstance(job, MonthlyTotals) else job.last_written).paths()
    )
    assert_tables_equal(persisted.select(*result.columns), result)


def test_replaying_uncommitted_batch_does_not_duplicate_alerts(spark, location, inbox):
    class FailAfterWriteVatAlerts(VatAlerts):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            raise RuntimeError("stopped by the test")

    rates = table(spark, "vat_rates", [rate("ES", -1, 99999, "0.1")])
    write_event_batch(inbox, [event(1, 1, 0, make_order())])
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterWriteVatAlerts(spark, location, rates).catch_up(
            read_feed_stream(spark, str(inbox))
        )
    write_event_batch(
        inbox, [event(1, 1, 0, make_order()), event(2, 1, 0, make_order())]
    )
    alerts = VatAlerts(spark, location, rates).catch_up(
        read_feed_stream(spark, str(inbox))
    )
    assert collect_sorted_rows(alerts, "event_id") == [(1,), (2,)]


def test_monthly_totals_update_after_each_batch(spark, location, inbox):
    october_refunds = [refund(1, "2025-10-01T10:00:00", payment(1, "30"))]
    steps = [
        (
            [
                event(1, 1, 1, make_order()),
                event(2, 2, 1, make_order(refunds=october_refunds)),
            ],
            [("202509", 200), ("202510", -30)],
        ),
        ([event(3, 2, 3), event(4, 1, 2, make_order(subtotal="60"))], [("202509", 60)]),
        ([event(5, 2, 2, make_order())], [("202509", 60)]),
    ]
    job = MonthlyTotals(spark, location)
    query = job.start(read_feed_stream(spark, str(inbox)), every="1 second")
    try:
        for batch_index, (events, expected_totals) in enumerate(steps):
            staging_path = inbox / "_arriving"
            pq.write_table(make_arrow_table("order_updates", events), staging_path)
            staging_path.rename(inbox / f"{batch_index}.parquet")
            query.processAllAvailable()
            assert (
                collect_sorted_rows(job.read(), "order_month_yyyymm", "gross")
                == expected_totals
            )
    finally:
        query.stop()


def test_invalid_events_are_quarantined_without_updating_orders(spark, location, inbox):
    write_event_batch(
        inbox,
        [
            event(1, 1, 1, make_order()),
            event(2, 1, 2, '{"cut off'),
            event(2, 1, 2, '{"cut off'),
        ],
    )
    job = CurrentOrders(spark, location)
    assert collect_sorted_rows(
        job.catch_up(read_feed_stream(spark, str(inbox))), "event_id"
    ) == [(1,)]
    assert collect_sorted_rows(job.quarantine.read(), "event_id", "raw_json") == [
        (2, '{"cut off')
    ]


def test_job_starts_with_empty_input_directory(spark, location, inbox):
    assert (
        MonthlyTotals(spark, location)
        .catch_up(read_feed_stream(spark, str(inbox)))
        .isEmpty()
    )
    write_event_batch(inbox, [event(1, 1, 1, make_order())])
    assert collect_sorted_rows(
        MonthlyTotals(spark, location).catch_up(read_feed_stream(spark, str(inbox))),
        "gross",
    ) == [(100,)]


@pytest.mark.parametrize(
    "unwritten",
    [["checkpoint/commits"], ["checkpoint/commits", "tables/_spark_metadata"]],
)
def test_document_files_are_ingested_exactly_once(spark, location, inbox, unwritten):
    refunded_json = to_json_text(
        make_order(
            id=7,
            refunds=[
                refund(1, "2025-10-01T10:00:00", payment(1, "30")),
                refund(2, None),
            ],
        )
    )
    undated_json = to_json_text(make_order(None, refunds=[refund(1, None)]))
    (inbox / "monday.jsonl").write_text(f"{refunded_json}\n \n{refunded_json} x\r\n")
    ingest_document_files(spark, str(inbox), location=location)
    # Simulate a crash just after or just before the sink commits.
    for log_dir in unwritten:
        for filename in ("0", ".0.crc"):
            Path(location, log_dir, filename).unlink()
    (inbox / "tuesday").mkdir()
    (inbox / "tuesday" / "late.jsonl").write_text(undated_json)

    for _ in range(2):
        counts = collect_sorted_rows(
            ingest_document_files(spark, str(inbox), location=location)
        )
        assert counts == [
            ("loaded", "202509", 1, 2, 1),
            ("no_time", None, 1, 1, 1),
            ("unusable", None, 1, 0, 0),
        ]
    job = DocumentIngest(spark, location)
    assert collect_sorted_rows(job.orders.read(["202509"]), "document_id", "gross") == [
        ("7", 100)
    ]
    assert collect_sorted_rows(job.refunds.read(["202510"]), "document_id", "paid") == [
        ("7", 30)
    ]
    quarantined_rows = collect_sorted_rows(job.quarantine.read(), "status", "raw_json")
    assert quarantined_rows == [
        ("no_time", undated_json),
        ("unusable", f"{refunded_json} x"),
    ]


def test_ingest_starts_with_empty_input_directory(spark, location, inbox):
    assert ingest_document_files(spark, str(inbox), location=location).isEmpty()


def test_ingest_rejects_location_with_published_tables(spark, location):
    StoredTable(spark, f"{location}/quarantine").replace(spark.range(1))
    with pytest.raises(ValueError, match="published tables"):
        DocumentIngest(spark, location)


def test_ingest_strips_byte_order_mark_from_every_line(spark, location, inbox):
    (inbox / "marked.jsonl").write_text(
        f"\ufeff{to_json_text(make_order())}\n" * 2, encoding="utf-8"
    )
    assert collect_sorted_rows(
        ingest_document_files(spark, str(inbox), location=location)
    ) == [("loaded", "202509", 2, 0, 0)]
