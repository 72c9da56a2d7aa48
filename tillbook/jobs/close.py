"""Period close with data quality checks that exclude defective orders from the published reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, size

from tillbook.functions.periods import checked_month
from tillbook.operators import quality, report, versions
from tillbook.operators.netting import ReportMode
from tillbook.operators.report import MONTH
from tillbook.operators.summaries import sales_by_channel
from tillbook.policy import Breakdown
from tillbook.sources.store import StoredTable
from tillbook.sources.workspace import materialize

_FIELDS = tuple(
    dict.fromkeys([*report.REPORT_FIELDS, "refund_months", *quality.PARSE_ERROR_FIELDS])
)


class ValidatedMonthlyClose:
    """Validate orders and publish monthly reports.

    `table` holds the reports and is queryable in SQL as `name`. `held_back` lists the rows
    quarantined by the latest validation run.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.name = name
        self.table = StoredTable(spark, f"{location}/report", MONTH, name)
        self.held_back = StoredTable(spark, f"{location}/held_back")

    def publish(
        self,
        documents: DataFrame,
        months: Sequence[str],
        mode: ReportMode = ReportMode.CORRECTED,
        strict: bool = False,
    ) -> None:
        """Validate every order's current document, regardless of month, then overwrite the given months.

        An order with a missing timestamp, an unparseable number, a malformed list or an undated refund is
        quarantined with all its refunds, with no fallback to an older version. Quarantined orders and
        unusable rows are recorded with their `defects`. With `strict`, any defect raises `ValueError`
        and leaves the report table unchanged.
        """
        months = list(map(checked_month, months))
        defects = array_remove(quality.parse_errors(), "inner_not_a_list")
        is_defective = size(defects) > 0
        candidates = versions.select_candidate_versions(
            documents, report.is_booked_in(months) | is_defective, *_FIELDS
        )
        current_orders = materialize(
            versions.current_orders(candidates, "loaded_at", *_FIELDS)
        )

        rows_to_validate = current_orders.unionByName(
            candidates.filter("not usable").select(*current_orders.columns)
        )
        invalid_rows = rows_to_validate.filter(is_defective).select(
            "order_id", "loaded_at", defects.alias("defects")
        )
        self.held_back.replace(invalid_rows.hint("rebalance"))
        if strict and (
            invalid_row := self.held_back.read().select("order_id", "defects").first()
        ):
            raise ValueError(
                f"found {invalid_row.asDict()}; all findings are listed at {self.held_back.location}"
            )
        report_rows = report.report_rows(
            report.book_per_document(
                current_orders.filter(~is_defective), ReportMode(mode)
            )
        )
        self.table.replace(report_rows.filter(col(MONTH).isin(months)), months)

    def summary(self, months: Sequence[str], breakdown: Breakdown) -> DataFrame:
        """Aggregate the months' sales by market, channel and currency, reading the table by its catalog name."""
        return sales_by_channel(self.spark.table(self.name), months, breakdown)
