"""Change feed consumers that maintain the latest state of each order and running report totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillbook.functions.refunds import total_refund_amount
from tillbook.operators import report, versions
from tillbook.operators.report import BOOKING_FIELDS, MONTH
from tillbook.operators.skew import last_per_key
from tillbook.sources.keyed import KeyedTable, ActiveOrders, event_quarantine
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import ensure_parallelism
from tillbook.sources.workspace import cached
from tillbook.streaming.consumer import Consumer

_VERSION_COLUMNS = ("updated_at", "event_id")
_latest_per_order = partial(last_per_key, keys=["order_id"], order=_VERSION_COLUMNS)
_EVENT_COLUMNS = ("order_id", "event_id", "updated_at")


class CurrentOrders(Consumer):
    """Upserts each order's latest priced state into `orders.table` and writes invalid events to `quarantine`."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = event_quarantine(spark, location)
        self.orders = ActiveOrders(spark, location, _VERSION_COLUMNS)

    @property
    def last_written(self) -> StoredTable:
        return self.orders.table

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        fields = ["order_month", "payment_currency", "gross", "refund_count"]
        parsed_events = versions.parse_events(
            ensure_parallelism(batch), *fields, "refunds"
        ).withColumns(
            {
                "total_paid": total_refund_amount(col("refunds")),
                "raw_json": when(~col("valid"), col("raw_json")),
            }
        )
        with cached(parsed_events.drop("refunds")) as events:
            self.quarantine.merge(versions.invalid_events(events), batch_id)
            self.orders.merge(
                events.filter("valid").select(
                    *_EVENT_COLUMNS, "deleted", *fields, "total_paid"
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the current orders, excluding deleted ones."""
        return self.orders.table.read()


class MonthlyTotals(Consumer):
    """Maintains standard report totals per month and currency in `totals`, using each order's latest version.

    Each batch retracts the amounts of its orders' previous versions, stored in `orders`, and adds those of
    their latest versions. It reads only the partitions containing those orders. Deletes are stored as
    tombstones and versioned like any other event.
    """

    _KEYS = (MONTH, "payment_currency")
    _FIGURES = ("report_rows", "gross", "tax", "net")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.totals = StoredTable(spark, f"{location}/totals")
        self.orders = KeyedTable(
            spark, f"{location}/orders", "order_id", _latest_per_order
        )

    @property
    def last_written(self) -> StoredTable:
        return self.orders

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        parsed_events = versions.parse_events(
            ensure_parallelism(batch), *BOOKING_FIELDS
        )
        with cached(
            parsed_events.filter("valid").select(
                *_EVENT_COLUMNS, "deleted", *BOOKING_FIELDS
            )
        ) as updates:
            # Write the totals first: they are computed from the state of `orders` before this batch is merged.
            self.totals.replace(self._totals_with(updates), batch_id=batch_id)
            self.orders.merge(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the totals for each month and currency that has report rows."""
        return self.totals.read()

    def _totals_with(self, updates: DataFrame) -> DataFrame:
        if not self.orders.exists():
            return self._booked(_latest_per_order(updates))
        previous_versions = self.orders.matching(updates)
        retractions = self._booked(previous_versions).withColumns(
            {name: -col(name) for name in self._FIGURES}
        )
        additions = self._booked(
            _latest_per_order(previous_versions.unionByName(updates))
        )
        totals_and_deltas = (
            self.totals.read().unionByName(retractions).unionByName(additions)
        )
        totals = totals_and_deltas.groupBy(*self._KEYS).agg(
            *(F.sum(name).alias(name) for name in self._FIGURES)
        )
        return totals.filter("report_rows > 0")

    def _booked(self, orders: DataFrame) -> DataFrame:
        grouped_rows = report.book_per_document(orders).groupBy(*self._KEYS)
        return grouped_rows.agg(
            count("*").alias("report_rows"),
            *report.sum_shown_amounts("gross", "tax", "net"),
        )
