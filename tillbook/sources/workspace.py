"""Intermediate results, written to the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).temporary_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage. Use for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that readers benefit from column pruning.

    A checkpoint also inherits Spark's size estimate, which iterative self-joins square on every pass
    until planning takes longer than execution. Reading from Parquet resets the estimate to the actual size.
    """
    path = f"{new_temp_location(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for multiple writes. Lost partitions are recomputed from the source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def new_temp_location(spark: SparkSession) -> str:
    """Create a temporary output directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_folder()
