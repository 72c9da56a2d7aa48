"""Deduplicate refunds from a change feed in which each order version repeats all of its earlier refunds.

Each row takes its values from the event with the lowest id. Keeping the first event received would
make the tables depend on arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from tillbook.functions.periods import checked_month
from tillbook.functions.preselection import may_have_refunds
from tillbook.operators.refunds import explode_refunds
from tillbook.operators.skew import first_per_key
from tillbook.operators.versions import parse_events
from tillbook.sources.documents import apply_preselection, parse_orders
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import ensure_parallelism
from tillbook.sources.workspace import cached
from tillbook.streaming.consumer import Consumer


def _explode_event_refunds(batch: DataFrame) -> DataFrame:
    """Return one row per refund in each valid upsert, with its array position as `refund_no`."""
    candidate_events = apply_preselection(ensure_parallelism(batch), may_have_refunds())
    upserts = parse_events(candidate_events, "payment_currency", "refunds").filter(
        "valid"
    )
    refunds = explode_refunds(
        upserts, "order_id", "event_id", "received_at", "payment_currency"
    )
    return refunds.withColumnRenamed("event_id", "first_event_id")


class RefundTransactions(Consumer):
    """Maintains `ledger` with one row per order and refund transaction id. Later versions never delete rows."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        first_per_transaction = partial(
            first_per_key,
            keys=["order_id", "transaction_id"],
            order=["first_event_id", "refund_no", "transaction_no"],
        )
        self.ledger = KeyedTable(
            spark, f"{location}/ledger", "order_id", first_per_transaction
        )

    @property
    def last_written(self) -> StoredTable:
        return self.ledger

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        exploded = _explode_event_refunds(batch).select(
            "*", posexplode("transactions").alias("transaction_no", "entry")
        )
        transactions = exploded.select(
            "order_id",
            "entry.transaction_id",
            "first_event_id",
            "refund_id",
            "refund_at",
            "entry.amount",
            "entry.transaction_currency",
            "entry.paying",
            "refund_no",
            "transaction_no",
        )
        with cached(
            transactions.filter("transaction_id is not null")
        ) as transactions_with_id:
            self.ledger.merge(transactions_with_id, batch_id)

    def read(self) -> DataFrame:
        """Return every refund transaction seen in the feed that has a non-null id."""
        return self.ledger.read().drop("refund_no", "transaction_no")


class ClosedMonthRefunds(Consumer):
    """Tracks late-arriving refunds that are dated in a closed month and were unknown at month-end close."""

    _KEY = ["order_id", "refund_id"]

    def __init__(self, spark: SparkSession, location: str, closed_through: str):
        super().__init__(spark, location)
        self.closed_through = checked_month(closed_through)
        self.known = KeyedTable(
            spark, f"{location}/known", "order_id", lambda refunds: refunds.distinct()
        )
        first_per_refund = partial(
            first_per_key, keys=self._KEY, order=["first_event_id", "refund_no"]
        )
        self.late = KeyedTable(spark, f"{location}/late", "order_id", first_per_refund)

    @property
    def last_written(self) -> StoredTable:
        return self.late

    def remember(self, documents: DataFrame) -> None:
        """Snapshot the refund ids known at close, once, so that batches don't have to parse `documents`."""
        if not self.known.exists():
            orders = parse_orders(
                apply_preselection(documents, may_have_refunds()), "refund_ids"
            )
            refund_keys = orders.select("order_id", explode("refund_ids"))
            self.known.merge(refund_keys.toDF(*self._KEY).dropna())

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        value_columns = [
            "first_event_id",
            "received_at",
            "refund_month",
            "payment_currency",
            "paid",
            "refund_tax",
        ]
        refunds = _explode_event_refunds(batch).filter(
            col("refund_month") <= self.closed_through
        )
        with cached(
            refunds.dropna(subset="refund_id").select(
                *self._KEY, *value_columns, "refund_no"
            )
        ) as candidates:
            late_refunds = self.late.settle(candidates).join(
                self.known.matching(candidates), self._KEY, "left_anti"
            )
            with cached(late_refunds):
                self.late.merge(late_refunds, batch_id)

    def read(self) -> DataFrame:
        """Return the late-arriving refunds that make a closed month's report stale."""
        return self.late.read().drop("refund_no")
