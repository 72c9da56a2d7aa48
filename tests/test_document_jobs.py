"""Tests for stored documents: version resolution, change feed processing and the typed order store.

The malformed JSON strings are synthetic and deliberately truncated.
"""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, lit

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.shop import (
    to_json_text,
    make_documents_df,
    event,
    timestamp_at_hour,
    make_order,
    stored,
    table,
)
from tillbook.jobs.documents import DocumentStore, store_defects, store_history
from tillbook.jobs.reports import ReportStore
from tillbook.jobs.typed_orders import TypedOrderStore
from tillbook.operators import balances, netting, orders, refunds, report, tax
from tillbook.operators.versions import (
    DIGEST_SETTING,
    TIE_BREAK_COLUMN,
    current_orders,
    with_tie_break,
)
from tillbook.plans.catalog import QUERIES
from tillbook.plans.defaults import SUMMARY_MONTHS
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import read_documents, read_events


@pytest.mark.usefixtures("in_several_partitions")
def test_selects_latest_usable_document_and_breaks_ties_by_byte_order(spark):
    rows = [
        stored(1, '{"name":"old"}'),
        stored(1, '{"name":"new"}', loaded=1),
        stored(1, '{"name":"cut off', loaded=2),
        # In UTF-16 these two would sort in the opposite order.
        stored(2, '{"name":"～"}', customer_id=9),
        stored(2, '{"name":"🎁"}', customer_id=None),
        stored(2, '{"name":"🎁"}', customer_id=5),
        stored(3, None),
    ]
    current_df = current_orders(
        table(spark, "json_orders", rows), "order_name", "customer_id"
    )
    assert collect_sorted_rows(current_df) == [(1, "new", None), (2, "🎁", 5)]


@pytest.mark.usefixtures("in_several_partitions")
def test_tie_break_payload_is_rarely_set_for_untied_rows(spark, sample_tables):
    tie_break_df = with_tie_break(read_documents(spark, sample_tables))
    counts_df = tie_break_df.groupBy("order_id", "loaded_at").agg(
        count("*").alias("rows"), count(TIE_BREAK_COLUMN).alias("texts")
    )
    assert counts_df.filter("rows > 1 and texts > 0").count() > 10
    assert counts_df.filter("rows = 1 and texts > 0").count() <= 1


def test_digests_limit_tie_break_to_tied_rows_with_different_payloads(spark, setting):
    setting(DIGEST_SETTING, True)
    rows = [
        stored(1, "{}"),
        *[stored(2, "{}")] * 2,
        stored(3, "{}"),
        stored(3, "{ }"),
        stored(3, "{}", loaded=1),
    ]
    tie_break_df = with_tie_break(table(spark, "json_orders", rows)).dropna(
        subset=TIE_BREAK_COLUMN
    )
    assert collect_sorted_rows(tie_break_df, "order_id", TIE_BREAK_COLUMN) == [
        (3, "{ }"),
        (3, "{}"),
    ]


def get_shuffle_write_bytes(spark):
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return (
        context.statusStore()
        .executorSummary(context.env().executorId())
        .totalShuffleWrite()
    )


def test_shuffles_payloads_only_for_duplicate_and_changed_orders(spark, location):
    rng = Random(1)
    large_rows = [
        stored(order_id, make_order(note=rng.randbytes(50_000).hex()))
        for order_id in range(100)
    ]
    documents_df = table(spark, "json_orders", [*large_rows, large_rows[0]])
    events_df = table(
        spark, "order_updates", [event(1, 1, 1, make_order()), event(2, 2, 1)]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    store = DocumentStore(spark, location)
    store.start(documents_df)
    store.apply(events_df)
    assert store_history(documents_df, events_df, f"{location}/history").count() == 102
    assert spark.read.parquet(*store.orders.table.paths()).count() == 99
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1_000_000


def test_change_feed_handles_out_of_order_batches_and_replay_after_interruption(
    spark, location, awkward_tables, stopped_after
):
    store = DocumentStore(spark, location)
    events_df = read_events(spark, awkward_tables)
    store.start(read_documents(spark, awkward_tables))
    is_newer = col("updated_at") >= lit(timestamp_at_hour(2))
    store.apply(events_df.filter(is_newer))
    with stopped_after(1):
        store.apply(events_df.filter(~is_newer))
    store.start(make_documents_df(spark))
    store.apply(events_df.filter(~is_newer))
    assert_matches_sql(store.read(), QUERIES["document_upsert"], awkward_tables)


def test_stale_upsert_does_not_restore_deleted_order(spark, location):
    store = DocumentStore(spark, location)
    store.start(make_documents_df(spark, make_order(), make_order()))
    store.apply(table(spark, "order_updates", [event(1, 1, 5), event(2, 9, 5)]))
    invalid_events = [
        event(5, 2, 6, "{"),
        event(5, 2, 6, "{"),
        event(6, 2, 6, change_type="DELETE"),
    ]
    store.apply(
        table(
            spark,
            "order_updates",
            [
                event(3, 1, 4, make_order()),
                event(4, 9, 4, make_order()),
                *invalid_events,
            ],
        )
    )
    assert collect_sorted_rows(store.read(), "order_id", "outcome") == [(2, "kept")]
    expected_quarantine = [
        (5, "unusable_document", "{"),
        (6, "unknown_change_type", None),
    ]
    assert (
        collect_sorted_rows(store.quarantine.read(), "event_id", "reason", "raw_json")
        == expected_quarantine
    )


def test_history_stores_document_for_each_version(spark, location):
    first = make_order(subtotal="1")
    second = make_order(subtotal="2")
    events_df = table(spark, "order_updates", [event(2, 1, 3), event(1, 1, 2, second)])
    history_df = store_history(make_documents_df(spark, first), events_df, location)
    assert collect_sorted_rows(history_df, "valid_from", "valid_to", "raw_json") == [
        (timestamp_at_hour(0), timestamp_at_hour(2), to_json_text(first)),
        (timestamp_at_hour(2), timestamp_at_hour(3), to_json_text(second)),
        (timestamp_at_hour(3), None, None),
    ]


def test_stores_each_defect_with_its_source_row(spark, location):
    store_defects(
        table(
            spark,
            "json_orders",
            [stored(1, make_order(country=None)), stored(1, "", loaded=1)],
        ),
        location,
    )
    assert collect_sorted_rows(StoredTable(spark, location).read()) == [
        (1, timestamp_at_hour(0), "no_country"),
        (1, timestamp_at_hour(0), "repeated_order"),
        (1, timestamp_at_hour(1), "repeated_order"),
        (1, timestamp_at_hour(1), "unusable"),
    ]


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory, awkward_tables):
    store = TypedOrderStore(spark, str(tmp_path_factory.mktemp("typed")))
    store.load(read_documents(spark, awkward_tables))
    return store


OPERATORS = {
    "order_headers": orders.headers,
    "month_boundary_shift": orders.times_that_change_month_in_utc,
    "customer_running_balance": balances.customer_statements,
    "refund_double_count_impact": netting.multiply_counted,
    "over_refunded_orders": refunds.over_refunded,
    "tax_lines_breakdown": tax.tax_by_line_rate,
    "report_correction_bridge": report.correction_bridge,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_match_sql_on_typed_orders(typed, awkward_tables, name):
    assert_matches_sql(OPERATORS[name](typed.read()), QUERIES[name], awkward_tables)


def test_monthly_reports_use_partition_pruning_on_typed_orders(
    spark, location, typed, awkward_tables
):
    booked_df = typed.booked_in(SUMMARY_MONTHS)
    store = ReportStore(spark, location)
    assert {
        Path(file).parent.name.removeprefix("part=") for file in booked_df.inputFiles()
    } <= {*SUMMARY_MONTHS, "none"}
    store.build(booked_df, SUMMARY_MONTHS)
    assert_matches_sql(
        store.summary(SUMMARY_MONTHS), QUERIES["summary_from_documents"], awkward_tables
    )


def test_current_orders_rejects_month_filtered_typed_orders(typed):
    with pytest.raises(AnalysisException):
        current_orders(typed.booked_in(["202509"]), "gross")


def test_typed_store_loads_incrementally_and_detects_backdated_rows(spark, location):
    first = stored(1, make_order())
    second = stored(1, make_order(subtotal="5"), loaded=1)
    backdated = stored(2, None)
    store = TypedOrderStore(spark, location)
    store.load_new(table(spark, "json_orders", [first]))
    initial_paths = store.table.paths()
    store.load_new(table(spark, "json_orders", [first, second]))
    assert set(initial_paths) < set(store.table.paths())
    assert collect_sorted_rows(store.read(), "gross") == [(5,), (100,)]
    store.load_new(table(spark, "json_orders", [first, second, backdated]))
    assert collect_sorted_rows(store.read(), "order_id", "gross") == [
        (1, 5),
        (1, 100),
        (2, None),
    ]
