"""Stored tables with one row per key, where an upsert rewrites only the affected partitions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from tillbook.operators.sizes import broadcast_within_limit
from tillbook.operators.skew import last_per_key
from tillbook.sources.store import PARTITION_FOLDER, StoredTable

# Width of each partition's key range. Beyond `MAX_PARTITIONS`, ranges wrap around and share partitions.
NUMBERS_PER_PART = 2**20
MAX_PARTITIONS = 4096


class KeyedTable(StoredTable):
    """A table range-partitioned by `number`, a non-null integer derived from each row's key.

    `settle` deduplicates to one row per key, which makes merges idempotent and order-independent. Only
    deduplicated rows are stored. Recent orders have nearby `number` values, so a batch affects few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        number: Column | str,
        settle: Callable[[DataFrame], DataFrame],
        numbers_per_part: int | None = None,
    ):
        self.number = col(number) if isinstance(number, str) else number
        self.settle = settle
        range_index = floor(self.number / (numbers_per_part or NUMBERS_PER_PART))
        super().__init__(
            spark, location, pmod(range_index, lit(MAX_PARTITIONS)).cast("string")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose `number` appears in `df`, reading only the relevant partitions."""
        partitions, keys_df = self._touched_by(df)
        return self.read(partitions).join(
            keys_df, self.number == col("changed"), "left_semi"
        )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert changes into the table. Other rows in the affected partitions are copied without a shuffle.

        `changes_df` is read several times, so it should be cached or materialized.
        """
        if self.holds_batch(batch_id):
            return
        if not self.exists():
            self.replace(self._settled(changes_df), batch_id=batch_id)
            return
        partitions, keys_df = self._touched_by(changes_df)
        stored_df = self.read(partitions)
        is_changed = self.number == col("changed")
        candidates_df = stored_df.join(keys_df, is_changed, "left_semi").unionByName(
            changes_df, allowMissingColumns=True
        )
        self.replace(
            stored_df.join(keys_df, is_changed, "left_anti").unionByName(
                self._settled(candidates_df)
            ),
            partitions,
            batch_id,
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        # Deduplication shuffles each table partition across all tasks, so rebalance to avoid small files.
        return (
            self.settle(df)
            .withColumn(PARTITION_FOLDER, self.part)
            .hint("rebalance", PARTITION_FOLDER)
            .drop(PARTITION_FOLDER)
        )

    def _touched_by(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        partition_counts = dict(df.groupBy(self.part).count().collect())
        keys_df = df.select(self.number.alias("changed")).distinct()
        return sorted(partition_counts), broadcast_within_limit(
            keys_df, sum(partition_counts.values())
        )

    def _write_parts(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(PARTITION_FOLDER).parquet(path)


class ActiveOrders:
    """Maintains the latest version of each order in `table`, excluding deleted orders.

    The version of each order's latest delete is stored as a tombstone in `deletes`, which prevents
    an older, late-arriving change from reinserting the order.
    """

    def __init__(self, spark: SparkSession, location: str, version: Sequence[str]):
        get_latest_records = partial(last_per_key, keys=["order_id"], order=version)

        def get_active_records(df: DataFrame) -> DataFrame:
            return get_latest_records(df).filter("deleted is not true").drop("deleted")

        self.version = version
        self.table = KeyedTable(
            spark, f"{location}/orders", "order_id", get_active_records
        )
        self.deletes = KeyedTable(
            spark, f"{location}/deletes", "order_id", get_latest_records
        )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply inserts, updates and deletes. `changes_df` must have the table's columns and a `deleted` flag."""
        self.deletes.merge(
            changes_df.filter("deleted").select("order_id", *self.version, "deleted"),
            batch_id,
        )
        tombstones_df = self.deletes.matching(changes_df)
        self.table.merge(
            changes_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )


def event_quarantine(spark: SparkSession, location: str) -> KeyedTable:
    """Return the deduplicated quarantine table for a job's invalid events."""
    return KeyedTable(
        spark,
        f"{location}/quarantine",
        "event_id",
        lambda events_df: events_df.distinct(),
    )
