"""Maintain tables of order documents: latest versions, version history and defects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.operators import quality, versions
from tillbook.sources.keyed import KeyedTable, ActiveOrders, event_quarantine
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import materialize_as_parquet


class DocumentStore:
    """Maintain one document per active order in `orders.table`, updated from the change feed.

    A batch of events reads and rewrites only the partitions containing its orders. `loaded` retains the
    IDs and timestamps from the initial load to distinguish updates from inserts, even after a delete.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.orders = ActiveOrders(spark, location, ["version_at", "event_id"])
        self.loaded = KeyedTable(
            spark, f"{location}/loaded", "order_id", lambda df: df.distinct()
        )
        self.quarantine = event_quarantine(spark, location)

    def start(self, documents: DataFrame) -> None:
        """Load each order's current document, unless the initial load has already completed."""
        if not self.orders.table.exists():
            current_orders = versions.as_loaded_version(
                versions.current_orders(documents, "loaded_at", "raw_json")
            )
            outcome = lit("kept").alias("outcome")
            self.orders.table.replace(
                current_orders.select(
                    "order_id", outcome, "event_id", "version_at", "raw_json"
                )
            )
        if not self.loaded.exists():
            self.loaded.replace(self.read().drop("outcome", "raw_json"))

    def apply(self, events: DataFrame) -> None:
        """Merge a batch of change events. Batches may arrive out of order or be replayed."""
        parsed_events = materialize_as_parquet(versions.parse_events(events))
        self.quarantine.merge(versions.invalid_events(parsed_events))
        changes = versions.get_superseding_events(
            versions.get_latest_events(parsed_events, "raw_json"),
            self.loaded.matching(parsed_events),
        )
        outcome = (
            when(isnull("stored"), "inserted").otherwise("updated").alias("outcome")
        )
        version_at = col("updated_at").alias("version_at")
        self.orders.merge(
            materialize_as_parquet(
                changes.select(
                    "order_id", outcome, "event_id", version_at, "raw_json", "deleted"
                )
            )
        )

    def read(self) -> DataFrame:
        """Return each active order's document with its merge outcome: `inserted`, `updated` or `kept`."""
        return self.orders.table.read()


def store_history(documents: DataFrame, events: DataFrame, location: str) -> DataFrame:
    """Write every order version with its document and validity interval, and return the stored history."""
    table = StoredTable(documents.sparkSession, location)
    table.replace(versions.build_version_history(documents, events))
    return table.read()


def store_defects(documents: DataFrame, location: str) -> DataFrame:
    """Write the defects found in each document, and return the document count per defect."""
    defects_table = StoredTable(documents.sparkSession, location)
    defects_table.replace(quality.find_defects(documents).hint("rebalance"))
    return quality.count_defects(defects_table.read(), documents.count())
