"""Tests for skew handling, broadcast size limits, and query plans free of redundant scans and parsing."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, spark_partition_id

from tests.compare import assert_matches_sql, assert_tables_equal, collect_sorted_rows
from tests.shop import make_order, payment, refund, stored, table
from tillbook.operators import report, sizes, skew
from tillbook.operators.exchanges import find_original_sales
from tillbook.plans.catalog import QUERIES
from tillbook.sources.documents import parse_orders


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which two thirds of the rows have a null key."""
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, id % 50, null) as key", "id as step", "id % 7 - 3 as amount"
    )


def test_running_total_matches_window_sum_and_splits_hot_key(lopsided, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)
    result_df = skew.with_running_total(lopsided, ["key"], ["step"], "amount", "so_far")
    window_sum = F.sum("amount").over(Window.partitionBy("key").orderBy("step"))
    assert_tables_equal(result_df, lopsided.withColumn("so_far", window_sum))
    assert (
        max(
            count
            for _, count in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_next_value_matches_window_lead_across_partitions(lopsided, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    window_lead = lead("step").over(Window.partitionBy("key").orderBy("step"))
    assert_tables_equal(
        skew.with_next_value(lopsided, ["key"], "step", "next"),
        lopsided.withColumn("next", window_lead),
    )


@pytest.mark.usefixtures("in_several_partitions")
@pytest.mark.parametrize(("text_length", "broadcast"), [(1, True), (1000, False)])
def test_lookup_side_is_broadcast_only_within_size_limit(
    spark, setting, plan_of, text_length, broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(sizes.BROADCAST_LIMIT_SETTING, 10_000)
    lookup_df = sizes.prepare_lookup_side(
        spark.range(100).withColumn("text", lit("x" * text_length))
    )
    assert (
        "BroadcastHashJoin" in plan_of(spark.range(1000).join(lookup_df, "id"))
    ) == broadcast


@pytest.mark.parametrize(
    ("limit", "most_matches"), [(2**20, 350), (1000, 2000), (0, 10_000)]
)
def test_may_match_has_no_false_negatives_at_any_filter_size(
    spark, setting, limit, most_matches
):
    setting(sizes.BROADCAST_LIMIT_SETTING, limit)
    flagged_df = sizes.with_may_match(spark.range(10_000), spark.range(0, 900, 3))
    matches = {
        key for (key,) in collect_sorted_rows(flagged_df.filter("may_match"), "id")
    }
    assert matches >= set(range(0, 900, 3))
    assert len(matches) <= most_matches


@pytest.mark.usefixtures("in_several_partitions")
def test_hot_order_uses_skew_join_when_refund_totals_cannot_be_broadcast(
    spark, setting, plan_of
):
    setting(sizes.BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    refunded_order = make_order(
        refunds=[refund(1, "2025-09-11T10:00:00", payment(1, "0.01"))]
    )
    skewed_df = table(
        spark,
        "json_orders",
        [stored(1, refunded_order)] * 5000 + [stored(2, refunded_order)],
    ).repartition(4)
    booked_df = report.book_pooled(
        parse_orders(skewed_df, *report.BOOKING_FIELDS)
    ).select(report.GROSS)
    assert set(booked_df.collect()) == {(50,), (Decimal("99.99"),)}
    assert "skew=true" in plan_of(booked_df)


def test_find_original_sales_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = {order_id: order_id - 1 for order_id in range(1, 3000)}
    cycles = {5000: 5001, 5001: 5002, 5002: 5000, 5003: 5002, 5004: 5004}
    parents = {0: 9999, **chain, **cycles}
    documents_df = table(
        spark,
        "json_orders",
        (
            stored(child, make_order(replaces_order_id=parent))
            for child, parent in parents.items()
        ),
    )
    resolved_rows = [
        (order_id, 0, order_id, 3000, "202509") for order_id in range(3000)
    ]
    assert collect_sorted_rows(find_original_sales(documents_df)) == resolved_rows + [
        (order_id, None, None, None, None) for order_id in cycles
    ]


@pytest.mark.usefixtures("in_several_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "monthly_report_corrected",
        "same_month_refund_totals",
        "refund_reserve_estimate",
        "vat_booked_by_zone",
    ],
)
def test_documents_are_scanned_and_parsed_once_without_cross_joins_or_python_udfs(
    spark, tiny_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_tables))
    assert plan.count("from_json(") == 1
    assert len(re.findall(r"ReadSchema: .*raw_json", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.usefixtures("in_several_partitions")
@pytest.mark.parametrize(
    "name", ["customer_running_balance", "exchange_chain_roots", "report_sorted_export"]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, tiny_tables, name
):
    result_df = QUERIES[name](spark, tiny_tables)
    result_df.collect()
    java_context = spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, QUERIES[name], tiny_tables)


def test_unused_json_fields_are_pruned(spark, tiny_tables, plan_of):
    assert "refunds" not in plan_of(QUERIES["order_amounts"](spark, tiny_tables))


def test_summary_pushes_down_filters_and_shuffles_once(spark, tiny_tables, plan_of):
    plan = plan_of(QUERIES["sales_summary"](spark, tiny_tables))
    assert re.search(
        r"PushedFilters: .*In\(order_month_yyyymm.*EqualTo\(is_choose_tag,0\)", plan
    )
    assert "order_note" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize("name", ["top_refunded_orders", "audit_sample"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, tiny_tables, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, tiny_tables))
    )
