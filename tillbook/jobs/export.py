"""Export monthly reports as CSV files for finance staff."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillbook.operators.report import MONTH, REPORT_SORT_COLUMNS
from tillbook.operators.sizes import broadcast_within_limit
from tillbook.sources.store import PARTITION_FOLDER, StoredTable
from tillbook.sources.workspace import materialize

# RFC 4180 quoting. Null is written as an empty field, and an empty string as two quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ReportExporter(StoredTable):
    """Write one directory of CSV files per month, with rows sorted across files in file name order.

    `replace(report)` runs the export, and `paths()` returns the directories of the current export. Large
    months are sorted and written in parallel. By default, each file fits in one spreadsheet.
    """

    def __init__(
        self, spark: SparkSession, location: str, rows_per_file: int = 1_000_000
    ):
        super().__init__(spark, location, MONTH)
        self.rows_per_file = rows_per_file

    def numbered_lines(self, *columns: str) -> DataFrame:
        """Read the given columns from the export, with each record's month and `line_number` in that month."""
        export_df = self.read()
        # Each file is read in full by a single task, so these IDs are consecutive within a file.
        position = monotonically_increasing_id().alias("position")
        records = materialize(
            export_df.select(MONTH, "_metadata.file_name", position, *columns)
        )

        file_keys = [MONTH, "file_name"]
        file_stats = records.groupBy(*file_keys).agg(
            count("*").alias("lines"), F.max("position").alias("last")
        )
        last_line = F.sum("lines").over(Window.partitionBy(MONTH).orderBy("file_name"))
        file_offsets = file_stats.select(
            *file_keys, (last_line - col("last")).alias("shift")
        )
        joined_df = records.join(
            broadcast_within_limit(file_offsets, len(export_df.inputFiles())), file_keys
        )
        return joined_df.select(
            MONTH, (col("position") + col("shift")).alias("line_number"), *columns
        )

    def _write_parts(self, df: DataFrame, path: str) -> None:
        sort_columns = [PARTITION_FOLDER, *REPORT_SORT_COLUMNS]
        # Salt the range key with the source partition ID so that skewed sort keys can span partitions.
        partitioned_df = (
            df.withColumn("task", spark_partition_id())
            .repartitionByRange(*sort_columns, "task")
            .drop("task")
        )
        writer = partitioned_df.sortWithinPartitions(*sort_columns).write
        writer.options(
            **_CSV_OPTIONS, maxRecordsPerFile=self.rows_per_file
        ).partitionBy(PARTITION_FOLDER).csv(path)

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        # Spark reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex
        )
        return reader.csv(paths)
