"""Build, backfill and close monthly reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, explode, lit, size, when

from tillbook.functions.labels import FLAGS, flag_name
from tillbook.functions.periods import checked_month, month_range
from tillbook.jobs.typed_orders import TypedOrderStore
from tillbook.operators import quality, report, versions
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import MONTH
from tillbook.operators.summaries import sales_by_market, with_channel_flags
from tillbook.policy import Breakdown
from tillbook.sources.documents import parse_orders
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import materialize

log = logging.getLogger(__name__)

_FIELDS = tuple(
    dict.fromkeys([*report.REPORT_FIELDS, "refund_months", *quality.PARSE_ERROR_FIELDS])
)


class ReportStore:
    """Manage the monthly reports at a storage location.

    `table` holds the report rows, partitioned by month, and is registered as a catalog view if `name` is
    given. `problems` holds the parse errors from each month's latest build. `set_aside` holds the
    documents and refunds that the latest backfill could not assign to a month.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        breakdown: Breakdown = Breakdown(),
    ):
        self.spark = spark
        self.location = location
        self.breakdown = breakdown
        self.table = StoredTable(spark, f"{location}/report", MONTH, name)
        self.problems = StoredTable(spark, f"{location}/problems", MONTH)
        self.set_aside = StoredTable(spark, f"{location}/set_aside")

    def build(
        self,
        documents: DataFrame,
        months: Sequence[str],
        mode: ReportMode = ReportMode.STANDARD,
        strict: bool = False,
    ) -> None:
        """Build reports for the given months from order documents, overwriting only those partitions.

        Every document is parsed. A row's parse errors are recorded under each month it is booked in, or
        could be booked in if a timestamp or list is unparseable. Both modes include errors from superseded
        rows. With `strict`, any parse error raises `ValueError` and leaves the reports unchanged.
        """
        months = list(map(checked_month, months))
        orders = materialize(
            _parse_orders(
                documents,
                mode,
                report.is_booked_in(months) | report.has_unknown_booking_month(),
            )
        )
        self._list_problems(orders, months, strict)
        self.table.replace(self._report_rows(orders, mode, months), months)
        log.info("built %s in %s mode at %s", months, mode, self.table.location)

    def backfill(
        self,
        documents: DataFrame,
        start_month: str | None = None,
        end_month: str | None = None,
        mode: ReportMode = ReportMode.STANDARD,
        strict: bool = False,
        months_per_step: int = 12,
    ) -> list[str]:
        """Build and return the missing months, optionally limited to `start_month` through `end_month`.

        Documents are parsed once into a staging table partitioned by month, and each batch reads only the
        partitions it needs. An interrupted run resumes from the staging table and ignores `documents`.
        """
        start_month, end_month = checked_month(start_month or "000101"), checked_month(
            end_month or "999912"
        )
        staging = TypedOrderStore(
            self.spark,
            f"{self.location}/backfill/{ReportMode(mode)}-{start_month}-{end_month}",
        )
        existing_months = self.table.parts()
        if set(staging.months()) <= set(existing_months):
            months_to_stage = F.filter(
                report.booking_months(),
                lambda month: month.between(start_month, end_month)
                & ~month.isin(existing_months),
            )
            staging.store(
                _parse_orders(
                    documents,
                    mode,
                    (size(months_to_stage) > 0) | report.has_unknown_booking_month(),
                ),
                months_to_stage,
            )
        missing_months = sorted(set(staging.months()) - set(existing_months))

        self.set_aside.replace(report.find_unbookable(staging.doubtful()))
        try:
            self._list_problems(
                staging.booked_in(missing_months), missing_months, strict
            )
        except ValueError:
            # Clear the staging table so the next run rereads the documents, which may have been fixed by then.
            staging.table.recreate(staging.table.read([]).schema)
            raise
        if not self.table.exists() and not missing_months:
            self.table.replace(self._report_rows(staging.doubtful(), mode, []))
        for start in range(0, len(missing_months), months_per_step):
            batch_months = missing_months[start : start + months_per_step]
            self.table.replace(
                self._report_rows(staging.booked_in(batch_months), mode, batch_months),
                batch_months,
            )
            log.info("backfilled %s at %s", batch_months, self.table.location)
        return missing_months

    def take_over(self, reports: DataFrame) -> None:
        """Import externally built reports, skipping months that are already stored."""
        channel_keywords = self.breakdown.channel_words
        flag_index = list(report.REPORT_TYPES).index(FLAGS[0])
        columns = [
            col(name).cast(data_type)
            for name, data_type in report.REPORT_TYPES.items()
            if name not in FLAGS
        ]
        reports_with_flags = with_channel_flags(reports, channel_keywords).select(
            *columns[:flag_index],
            *map(flag_name, channel_keywords),
            *columns[flag_index:],
        )
        draft = self.table.draft(
            reports_with_flags.filter(~col(MONTH).isin(self.table.parts()))
        )
        self.table.publish(draft, draft.folders)

    def close(
        self,
        documents: DataFrame,
        month: str,
        earlier_reports: DataFrame | None = None,
        mode: ReportMode = ReportMode.STANDARD,
        strict: bool = False,
    ) -> DataFrame:
        """Run the month-end close: build the month, then return a year-to-date summary of the stored reports."""
        months = month_range(f"{checked_month(month)[:4]}01", month)
        if earlier_reports is not None:
            self.take_over(earlier_reports)
        self.build(documents, [month], mode, strict)
        return self.summary(months)

    def build_and_summarize(
        self,
        documents: DataFrame,
        start_month: str,
        end_month: str,
        mode: ReportMode = ReportMode.STANDARD,
        strict: bool = False,
    ) -> DataFrame:
        """Build and store `start_month` through `end_month` in one pass, and return their summary."""
        months = month_range(start_month, end_month)
        self.build(documents, months, mode, strict)
        return self.summary(months)

    def summary(
        self, months: Sequence[str], merge_other_markets: bool = False
    ) -> DataFrame:
        """Aggregate the stored sales for the given months by market, currency and channel."""
        return sales_by_market(
            self.table.read(months), months, merge_other_markets, self.breakdown
        )

    def in_reading_order(self, month: str) -> DataFrame:
        """Return a month's stored report in the sort order used by finance."""
        return self.table.read([month]).orderBy(*report.REPORT_SORT_COLUMNS)

    def _list_problems(
        self, orders: DataFrame, months: list[str], strict: bool
    ) -> None:
        target_months = lit(months).cast("array<string>")
        booked_months = array_intersect(target_months, report.booking_months())
        affected_months = when(
            report.has_unknown_booking_month(), target_months
        ).otherwise(booked_months)
        errors_by_month = orders.withColumn("problem", explode("problems")).withColumn(
            MONTH, explode(affected_months)
        )
        self.problems.replace(
            errors_by_month.select(MONTH, "order_id", "loaded_at", "problem"), months
        )
        if strict and (
            first_error := self.problems.read(months)
            .select("order_id", "problem")
            .first()
        ):
            raise ValueError(
                f"found {first_error.asDict()}; all problems are listed at {self.problems.location}"
            )

    def _report_rows(
        self, orders: DataFrame, mode: ReportMode, months: Sequence[str]
    ) -> DataFrame:
        booked_orders = orders.filter(col("counts") & report.is_booked_in(months))
        entries = (
            report.book_per_document(booked_orders, mode)
            if mode == ReportMode.CORRECTED
            else report.book_pooled(booked_orders)
        )
        return report.report_rows(entries, self.breakdown.channel_words).filter(
            col(MONTH).isin(*months)
        )


def _parse_orders(
    documents: DataFrame, mode: ReportMode, predicate: Column
) -> DataFrame:
    """Parse documents and return the orders matching `predicate`.

    `counts` flags the rows to report in this mode. `problems` lists each source row's parse errors once.
    """
    columns = ["order_id", "loaded_at", *_FIELDS]
    parse_errors = quality.parse_errors().alias("problems")
    if ReportMode(mode) == ReportMode.STANDARD:
        return (
            parse_orders(documents, *_FIELDS)
            .filter(predicate)
            .select(*columns, parse_errors, lit(True).alias("counts"))
        )
    candidates = versions.select_candidate_versions(documents, predicate, *_FIELDS)
    error_rows = candidates.select(
        *columns, parse_errors, lit(False).alias("counts")
    ).filter(size("problems") > 0)
    current_orders = versions.current_orders(candidates, *columns[1:]).withColumn(
        "counts", lit(True)
    )
    return error_rows.unionByName(current_orders, allowMissingColumns=True).filter(
        predicate
    )
