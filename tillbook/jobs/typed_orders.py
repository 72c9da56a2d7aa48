"""Parse order documents once and store them as typed columns for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tillbook.operators.report import booking_months, has_unknown_booking_month
from tillbook.operators.versions import TIE_BREAK_COLUMN, with_tie_break
from tillbook.sources.documents import TYPED_FIELDS, parse_orders
from tillbook.sources.store import DEFAULT_PARTITION, StoredTable

_PARTITION_COLUMN = "filed_under"


class TypedOrderStore:
    """Store every source row with all its typed fields in place of the raw JSON.

    Operators and jobs that accept `documents` also accept rows from this table, unless they output or
    compare the raw JSON. They then skip parsing and read only the Parquet columns they need.

    A row is written to the partition for its order month and for every other month in which it has a
    refund. The few rows with an unknown booking month are also written to the default partition. A
    monthly report reads that month's partition and the default partition.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, _PARTITION_COLUMN)

    def load(self, documents: DataFrame) -> None:
        """Parse the documents and overwrite the table."""
        self.store(_parse_all_fields(documents), booking_months())

    def load_new(self, documents: DataFrame) -> None:
        """Incrementally load an append-only source, parsing only documents past the `loaded_at` watermark.

        Falls back to a full reload if the source row count up to the watermark differs from the stored count.
        """
        loaded_at_micros = unix_micros("loaded_at")
        stored_count, watermark = (
            self.read().agg(count("*"), F.max(loaded_at_micros)).first()
            if self.table.exists()
            else (0, 0)
        )
        is_new = col("loaded_at") > timestamp_micros(lit(watermark or 0))
        if stored_count and documents.filter(~is_new).count() == stored_count:
            self.table.append(
                _assign_month_partitions(
                    _parse_all_fields(documents.filter(is_new)), booking_months()
                )
            )
        else:
            self.load(documents)

    def store(self, parsed_orders: DataFrame, months: Column) -> None:
        """Overwrite the table with parsed orders, writing each row to the partitions in its `months` array."""
        self.table.replace(_assign_month_partitions(parsed_orders, months))

    def months(self) -> list[str]:
        """List the month partitions, excluding the default partition."""
        return [
            partition
            for partition in self.table.parts()
            if partition != DEFAULT_PARTITION
        ]

    def read(self) -> DataFrame:
        """Return all rows, deduplicated across partitions."""
        return _filter_month_partition(self.table.read(), col("order_month"))

    def doubtful(self) -> DataFrame:
        """Return the rows with at least one unknown booking month."""
        return self.table.read([DEFAULT_PARTITION]).drop(_PARTITION_COLUMN)

    def booked_in(self, months: Sequence[str]) -> DataFrame:
        """Return one copy of each row that is or could be booked in these months' standard reports.

        The result can't be used to find an order's current document, as a later version may be in another month.
        """
        first_matching_month = array_min(
            array_intersect(booking_months(), lit(list(months)))
        )
        return _filter_month_partition(
            self.table.read([*months, DEFAULT_PARTITION]), first_matching_month
        ).drop(TIE_BREAK_COLUMN)


def _parse_all_fields(documents: DataFrame) -> DataFrame:
    return parse_orders(with_tie_break(documents), *TYPED_FIELDS).drop("raw_json")


def _assign_month_partitions(parsed_orders: DataFrame, months: Column) -> DataFrame:
    months = coalesce(months, array())
    partitions = when(
        has_unknown_booking_month(), array_append(months, lit(None).cast("string"))
    ).otherwise(months)
    return parsed_orders.withColumn(_PARTITION_COLUMN, explode(partitions))


def _filter_month_partition(df: DataFrame, month: Column) -> DataFrame:
    return df.filter(col(_PARTITION_COLUMN).eqNullSafe(month)).drop(_PARTITION_COLUMN)
