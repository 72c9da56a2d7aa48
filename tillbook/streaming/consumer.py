"""Shared sources, checkpointing and exactly-once batch processing for streaming jobs.

No job sets a watermark, because events can arrive days late and every one must be accounted for. Since
nothing could ever be evicted from Spark's state store, jobs keep their state in their own tables.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.store import StoredTable
from tillbook.sources.tables import table_ddl

# Maximum files per micro-batch, which keeps batch size bounded regardless of the backlog.
FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the change feed from a directory of incoming Parquet files or from a single file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The streaming file source accepts a single file only if its path is a glob pattern.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(table_ddl("order_updates"))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files in a directory and its subdirectories as `raw_json` and `source_file`.

    Spark strips a byte order mark at the start of a file, so it is stripped from the start of every line too.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    raw_json = regexp_replace("value", r"^\uFEFF+", "").alias("raw_json")
    return reader.text(input_dir).select(
        raw_json, col("_metadata.file_path").alias("source_file")
    )


class Consumer(ABC):
    """Base class for jobs that write a stream's micro-batches to tables under `location`.

    On restart, Spark replays the unfinished batch. Each table records its last committed batch ID and
    skips replays, so no data is lost or duplicated. The tables and the streaming checkpoint share
    a location because they are only valid together.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @property
    @abstractmethod
    def last_written(self) -> StoredTable:
        """The table that `absorb` commits last. A batch committed here is committed to all tables."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Write one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's currently stored result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.trigger(**trigger)
        return writer.foreachBatch(self._absorb_once).start(
            checkpointLocation=f"{self.location}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        if not self.last_written.exists():
            self.absorb(
                self.prepare(self.spark.createDataFrame([], stream_df.schema)), None
            )
        return self.read()

    def _absorb_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.last_written.holds_batch(batch_id):
            self.absorb(batch_df, batch_id)
