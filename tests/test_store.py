"""Tests for stored tables: atomic commits, monthly partition overwrites and idempotent micro-batch writes."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import array, inline, lit, struct

from tests.compare import collect_sorted_rows
from tillbook.operators.skew import last_per_key
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import (
    materialize,
    get_checkpoint_dir,
    new_temp_location,
)


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return spark.range(1, numPartitions=1).select(
            inline(array(*map(to_struct, pairs)))
        )

    def to_struct(pair):
        return struct(
            lit(pair[0]).cast("string").alias("booked"), lit(pair[1]).alias("value")
        )

    return make_df


@pytest.fixture
def table(spark, location, rows):
    stored_table = StoredTable(spark, location, "booked")
    stored_table.replace(rows(("202501", 1), ("202502", 2), ("202503", 3), (None, 4)))
    return stored_table


def test_replace_preserves_other_months_and_clears_target_months_without_rows(
    table, rows
):
    table.replace(rows(("202501", 10)), ["202501", "202502"])
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        ("202501", 10),
        ("202503", 3),
    ]
    assert collect_sorted_rows(table.read(["202502"])) == []
    assert collect_sorted_rows(table.read(["202501"], table.release(1))) == [
        ("202501", 1)
    ]


def test_reading_a_month_prunes_other_partitions(table):
    assert {Path(file).parent.name for file in table.read(["202502"]).inputFiles()} == {
        "part=202502"
    }


def test_replace_rejects_partition_or_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="202502"):
        table.replace(rows(("202502", 10)), ["202501"])
    with pytest.raises(ValueError, match="columns and types"):
        table.replace(rows(("202501", "ten")), ["202501"])
    assert table.release_number() == 1


def test_interruption_before_commit_leaves_table_unchanged(
    spark, table, rows, stopped_after
):
    original_rows = collect_sorted_rows(table.read())
    with stopped_after(0):
        table.replace(rows(("202501", 10)))
    assert (
        collect_sorted_rows(StoredTable(spark, table.location).read()) == original_rows
    )
    assert table.superseded_paths() == []

    table.replace(table.read().filter("value = 1"))
    assert collect_sorted_rows(table.read()) == [("202501", 1)]
    assert len(table.superseded_paths()) == 2


def test_reading_unpublished_table_raises_file_not_found(spark, location):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, location).read()


def test_append_is_idempotent_per_batch_and_never_rewrites_files(spark, location, rows):
    stored_table = StoredTable(spark, location, "booked")
    path_counts = []
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6, 7]:
        stored_table.append(
            rows(("202501", batch_id), (f"2024{batch_id + 1:02d}", -1)), batch_id
        )
        path_counts.append(len(stored_table.paths(["202501"])))
    assert path_counts == [1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert stored_table.superseded_paths() == []
    assert [value for _, value in collect_sorted_rows(stored_table.read())] == [
        -1
    ] * 8 + list(range(8))


def test_registered_table_name_reflects_commits_from_any_writer(spark, table, rows):
    StoredTable(spark, table.location, "booked", "bookings").replace(
        rows(("202501", 10)), ["202501"]
    )
    table.replace(rows(("202502", 20)), ["202502", "202503"])
    assert collect_sorted_rows(spark.sql("SELECT * FROM bookings")) == [
        (None, 4),
        ("202501", 10),
        ("202502", 20),
    ]
    february_df = spark.sql("SELECT value FROM bookings WHERE booked = '202502'")
    assert {Path(file).parent.name for file in february_df.inputFiles()} == {
        "part=202502"
    }


@pytest.fixture
def keyed(spark, location):
    return KeyedTable(
        spark,
        location,
        "key",
        partial(last_per_key, keys=["key"], order=["value"]),
        numbers_per_part=10,
    )


def changes(spark, *pairs):
    return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS changes (key, value)")


def test_merge_stores_only_latest_row_per_key_regardless_of_arrival_order(spark, keyed):
    for batch in [
        [(1, 5), (1, 1), (-7, 0)],
        [(1, 3), (22, 1)],
        [(22, 2), (1, 4), (2, 2)],
    ]:
        keyed.merge(changes(spark, *batch))
    assert (
        collect_sorted_rows(spark.read.parquet(*keyed.paths()))
        == collect_sorted_rows(keyed.read())
        == [(-7, 0), (1, 5), (2, 2), (22, 2)]
    )


def test_single_key_upsert_reads_and_rewrites_only_its_partition(spark, keyed):
    keyed.merge(changes(spark, (1, 1), (12, 1), (13, 1), (25, 1)))
    unaffected_paths = keyed.paths(["0", "2"])
    update_df = changes(spark, (12, 2))
    assert collect_sorted_rows(keyed.matching(update_df)) == [(12, 1)]
    for partition_dir in unaffected_paths:
        for file in Path(partition_dir).glob("*.parquet"):
            file.write_text("corrupted on purpose, so that reading it would fail")
    keyed.merge(update_df)
    assert collect_sorted_rows(keyed.read(["1"])) == [(12, 2), (13, 1)]
    assert keyed.paths(["0", "2"]) == unaffected_paths
    assert keyed.superseded_paths() == keyed.paths(["1"], keyed.release(1))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(urlparse(new_temp_location(spark)).path).is_relative_to(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            Mock(sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///a"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(Mock(sparkContext=context, conf={}))
