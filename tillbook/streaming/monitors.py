"""Alerts and health metrics for the change feed. Redelivered events are deduplicated and counted once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tillbook.operators.skew import last_per_key
from tillbook.operators.vat_checks import DESTINATION_KEY, find_rate_mismatches
from tillbook.operators.versions import parse_events
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import cached
from tillbook.streaming.consumer import Consumer

_HOUR_MICROS = 3600 * 1_000_000
_WEEK_MICROS = 7 * 24 * _HOUR_MICROS


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.distinct()


class VatAlerts(Consumer):
    """Writes to `alerts` each event whose charged VAT rate differs from the expected rate in `rates`.

    Alerts are deduplicated against the table itself. Each batch reads only the partitions for its event ids.
    """

    def __init__(self, spark: SparkSession, location: str, rates: DataFrame):
        super().__init__(spark, location)
        self.rates = rates
        self.alerts = KeyedTable(
            spark, f"{location}/alerts", "event_id", _deduplicate_events
        )

    @property
    def last_written(self) -> StoredTable:
        return self.alerts

    def prepare(self, stream: DataFrame) -> DataFrame:
        upserts = parse_events(stream, *DESTINATION_KEY, "tax_rate").filter(
            "valid and not deleted"
        )
        mismatches = find_rate_mismatches(upserts, self.rates)
        return mismatches.select(
            "event_id",
            "order_id",
            "updated_at",
            *DESTINATION_KEY,
            "charged_rate",
            "table_rate",
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        with cached(batch):
            self.alerts.merge(batch, batch_id)

    def read(self) -> DataFrame:
        """Return all alerts recorded so far."""
        return self.alerts.read()


class FeedHealth(Consumer):
    """Maintains counts of valid, invalid and late events per UTC arrival hour in `hours`.

    `events` stores one narrow row per event. Duplicates of an event share an arrival time, so only the
    hours present in a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.events = KeyedTable(
            spark,
            f"{location}/events",
            "hour_micros",
            _deduplicate_events,
            _WEEK_MICROS,
        )
        # Hourly counts never decrease, so the row with the highest event count is the latest for that hour.
        latest_per_hour = partial(last_per_key, keys=["hour_start"], order=["events"])
        self.hours = KeyedTable(
            spark,
            f"{location}/hours",
            unix_micros("hour_start"),
            latest_per_hour,
            _WEEK_MICROS,
        )

    @property
    def last_written(self) -> StoredTable:
        return self.hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_micros = unix_micros("received_at")
        return parse_events(stream).select(
            "event_id",
            "updated_at",
            "valid",
            "deleted",
            (received_micros - unix_micros("updated_at") > _HOUR_MICROS).alias("late"),
            (received_micros - pmod(received_micros, lit(_HOUR_MICROS))).alias(
                "hour_micros"
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        with cached(batch):
            self.events.merge(batch, batch_id)
            with cached(
                _aggregate_hourly(self.events.matching(batch))
            ) as hourly_metrics:
                self.hours.merge(hourly_metrics, batch_id)

    def read(self) -> DataFrame:
        """Return metrics for every hour in which an event arrived, including the latest, incomplete hour."""
        return self.hours.read()


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    is_valid = col("valid")
    is_deleted = col("deleted")
    return events.groupBy(timestamp_micros("hour_micros").alias("hour_start")).agg(
        count("*").alias("events"),
        count_if(is_valid & ~is_deleted).alias("upserts"),
        count_if(is_deleted).alias("deletes"),
        count_if(~is_valid).alias("invalid"),
        count_if("late").alias("late"),
        F.min("updated_at").alias("oldest_updated_at"),
    )
