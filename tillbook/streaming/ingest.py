"""Ingest order documents from JSON Lines files into typed tables."""

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.operators.report import REPORT_FIELDS
from tillbook.sources.documents import parse_orders
from tillbook.sources.files import Folder
from tillbook.sources.store import DEFAULT_PARTITION, PARTITION_FOLDER


class IngestedTable(NamedTuple):
    """A logical table in a shared sink, stored in its own partition as a struct column named after the table."""

    name: str
    read_sink: Callable[[], DataFrame]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table's committed rows, optionally limited to the given month partitions."""
        df = self.read_sink().filter(col("table") == self.name)
        return (
            df
            if partitions is None
            else df.filter(col(PARTITION_FOLDER).isin(list(partitions)))
        ).select(f"{self.name}.*")


class DocumentIngest:
    """Ingests `read_line_stream` output into `orders` and `refunds`, partitioned by order and refund month.

    Lines with status `unusable` or `no_time` go to `quarantine` with their raw text. Blank lines are
    skipped. The checkpoint tracks every file, so none is ingested twice. The three tables share a single
    Spark Parquet sink, so each file is read once and each batch is committed atomically across all of them.
    """

    def __init__(self, spark: SparkSession, location: str):
        if Folder(spark, location).has("quarantine/releases"):
            raise ValueError(
                f"{location} holds published tables, which a stream sink can't continue; use a new one"
            )
        self.spark = spark
        self.location = location
        self.quarantine = IngestedTable("quarantine", self._read_sink)
        self.refunds = IngestedTable("refunds", self._read_sink)
        self.orders = IngestedTable("orders", self._read_sink)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse each non-blank line into typed fields and assign its `status`."""
        lines_df = stream_df.filter(col("raw_json").rlike(r"[^ \t]"))
        parsed_df = parse_orders(
            lines_df,
            "usable",
            "document_id",
            "shipping_zip",
            "postcode_number",
            *REPORT_FIELDS,
        )
        is_undated = col("order_at").isNull()
        status = (
            when(~col("usable"), "unusable")
            .when(is_undated, "no_time")
            .otherwise("loaded")
        )
        return parsed_df.withColumns(
            {"status": status, "raw_json": when(is_undated, col("raw_json"))}
        ).drop("usable")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            _route_documents(self.prepare(stream_df))
            .writeStream.trigger(**trigger)
            .partitionBy("table", PARTITION_FOLDER)
        )
        return writer.start(
            f"{self.location}/tables",
            "parquet",
            checkpointLocation=f"{self.location}/checkpoint",
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Ingest all data that has arrived since the last run and return the counts."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Count the stored documents, refunds and undated refunds by status and order month."""
        orders_df = self.orders.read().selectExpr(
            "'loaded' as status", "order_month", "1 as documents"
        )
        refunds_df = self.refunds.read().selectExpr(
            "'loaded' as status",
            "order_month",
            "1 as refunds",
            "int(refund_at is null) as undated_refunds",
        )
        rejected_df = self.quarantine.read().selectExpr(
            "status", "1 as documents", "refunds", "undated_refunds"
        )
        combined_df = orders_df.unionByName(
            refunds_df, allowMissingColumns=True
        ).unionByName(rejected_df, allowMissingColumns=True)
        aggregations = (
            F.sum(name).alias(name)
            for name in ("documents", "refunds", "undated_refunds")
        )
        return combined_df.fillna(0).groupBy("status", "order_month").agg(*aggregations)

    @cached_property
    def _schema(self) -> StructType:
        return _route_documents(
            self.prepare(
                self.spark.createDataFrame([], "raw_json string, source_file string")
            )
        ).schema

    def _read_sink(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(f"{self.location}/tables")


def _route_documents(documents_df: DataFrame) -> DataFrame:
    """Emit one row per document and per refund of a loaded document, with its target table and month partition."""
    is_loaded = col("status") == "loaded"
    table = col("table")
    # Position 0 is a placeholder for the document's own row.
    entries = concat(
        array(lit(None)), coalesce(when(is_loaded, col("refunds")), array())
    )
    exploded_df = documents_df.select(
        "*", posexplode(entries).alias("entry", "refund")
    ).withColumn(
        "table",
        when(~is_loaded, "quarantine")
        .when(col("entry") > 0, "refunds")
        .otherwise("orders"),
    )
    undated_count = size(
        F.filter("refunds", lambda refund: refund["refund_at"].isNull())
    ).alias("undated_refunds")
    columns_by_table = {
        "quarantine": [
            "status",
            "source_file",
            "raw_json",
            size("refunds").alias("refunds"),
            undated_count,
        ],
        "refunds": ["document_id", "order_month", "payment_currency", "refund.*"],
        "orders": [
            name
            for name in documents_df.columns
            if name not in ("status", "raw_json", "refunds")
        ],
    }
    month = when(table == "orders", col("order_month")).otherwise(
        col("refund.refund_month")
    )
    return exploded_df.select(
        *(
            when(table == name, struct(*fields)).alias(name)
            for name, fields in columns_by_table.items()
        ),
        table,
        coalesce(month, lit(DEFAULT_PARTITION)).alias(PARTITION_FOLDER),
    )
