"""Incrementally refresh monthly reports from the change feed."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, flatten

from tillbook.operators import report, versions
from tillbook.operators.report import MONTH, REPORT_FIELDS
from tillbook.operators.sizes import broadcast_within_limit
from tillbook.operators.skew import last_per_key
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import materialize_as_parquet

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ("version_at", "event_id")
_FIELDS = (*REPORT_FIELDS, "refund_months")


class IncrementalReportStore:
    """Maintain the standard report for every month, using one document per order.

    `table` holds the reports, partitioned by month. `versions` tracks each order's reported version and
    its `months`. It includes deleted orders so that late-arriving older events are ignored. `changes`
    holds the orders from the latest refresh with their `old_months` and new `months`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, f"{location}/report", MONTH)
        self.changes = StoredTable(spark, f"{location}/changes")
        get_latest_versions = partial(
            last_per_key, keys=["order_id"], order=_VERSION_COLUMNS
        )
        self.versions = KeyedTable(
            spark, f"{location}/versions", "order_id", get_latest_versions
        )

    def start(self, documents: DataFrame) -> None:
        """Build all months from the current documents, unless the initial build has already completed."""
        if self.versions.exists():
            return
        orders = materialize_as_parquet(
            versions.as_loaded_version(
                versions.current_orders(documents, "loaded_at", *_FIELDS)
            )
        )
        self.table.replace(report.report_rows(report.book_per_document(orders)))
        self.versions.merge(
            orders.select(
                "order_id", *_VERSION_COLUMNS, report.booking_months().alias("months")
            ),
            batch_id=0,
        )

    def refresh(self, events: DataFrame) -> list[str]:
        """Apply change events and return the months that were rewritten.

        Only months with old or new rows for a changed order are rewritten. Other months and stored
        documents are not read. Any interrupted refresh is completed first.
        """
        recovered_months = self._apply_changes()
        latest_events = versions.get_latest_events(
            versions.parse_events(events, *_FIELDS), *_FIELDS
        )
        changes = versions.get_superseding_events(
            latest_events, self.versions.matching(events)
        )
        month_columns = {
            "old_months": col("stored.months"),
            "months": report.booking_months(),
        }
        self.changes.replace(
            changes.withColumns(month_columns)
            .drop("stored")
            .withColumnRenamed("updated_at", "version_at")
        )
        return sorted({*recovered_months, *self._apply_changes()})

    def _apply_changes(self) -> list[str]:
        batch_id = self.changes.release_number()
        if self.versions.holds_batch(batch_id):
            return []
        changes = self.changes.read()
        affected_months_df = changes.select(
            explode(flatten(array_compact(array("old_months", "months"))))
        )
        months = sorted(month for (month,) in affected_months_df.distinct().collect())
        if months:
            changed_orders = broadcast_within_limit(
                changes.select("order_id"), changes.count()
            )
            unchanged_rows = self.table.read(months).join(
                changed_orders, "order_id", "left_anti"
            )
            self.table.replace(
                unchanged_rows.unionByName(
                    report.report_rows(report.book_per_document(changes))
                ),
                months,
            )
        self.versions.merge(
            changes.select("order_id", *_VERSION_COLUMNS, "months"), batch_id
        )
        log.info("refreshed %s at %s", months, self.table.location)
        return months
