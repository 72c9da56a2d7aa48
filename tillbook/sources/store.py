"""Result tables with atomic commits: Spark writes to a new directory, which is then published in a snapshot.

    <location>/data/<number>-<id>/...     immutable Parquet files
    <location>/releases/<number>.json     snapshot listing the table's directories; the highest number is current

Overwriting in place could leave a month missing or partially written if the job failed mid-write,
and Spark can't overwrite files that the same job reads. Nothing is deleted, so every earlier period
close remains readable for auditing. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tillbook.sources.files import Folder

log = logging.getLogger(__name__)

# The partition column used in directory names, and the partition for rows without a partition value.
PARTITION_FOLDER = "part"
DEFAULT_PARTITION = "none"


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version: schema, directories per partition, last committed batch ID and view name."""

    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None
    name: str | None = None


class StoredTable:
    """A Parquet table. With `partition_by`, such as a month column, it can be read and overwritten by partition.

    If `name` is given, the table is also registered as a view in the session catalog. The name is
    saved in the snapshot, and every commit refreshes the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Column | str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.part = partition_by
        self.name = name
        self._releases = Folder(spark, f"{location}/releases")
        self._number = max(
            (
                int(filename.removesuffix(".json"))
                for filename in self._releases.names()
            ),
            default=0,
        )

    def release_number(self) -> int:
        """Return the latest snapshot number, which equals the number of commits."""
        while self._releases.has(_snapshot_filename(self._number + 1)):
            self._number += 1
        return self._number

    def release(self, number: int | None = None) -> Snapshot:
        """Return the snapshot with the given number, defaulting to the latest."""
        number = self.release_number() if number is None else number
        return (
            Snapshot(**json.loads(self._releases.read_text(_snapshot_filename(number))))
            if number
            else Snapshot()
        )

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self.release_number() > 0

    def parts(self) -> list[str]:
        """List the committed partitions, including empty ones."""
        return sorted(self.release().folders)

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        last_batch_id = self.release().batch_id
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def paths(
        self, partitions: Iterable[str] | None = None, release: Snapshot | None = None
    ) -> list[str]:
        """List the data directories of the table or the given partitions, for use with any Parquet reader."""
        partition_dirs = (release or self.release()).folders
        selected = partition_dirs if partitions is None else dict.fromkeys(partitions)
        return [
            f"{self.location}/{directory}"
            for partition in selected
            for directory in partition_dirs.get(partition, [])
        ]

    def superseded_paths(self) -> list[str]:
        """List directories used only by older snapshots or aborted jobs, for the owner to archive or delete."""
        snapshot_number = self.release_number()
        data_dir = f"{self.location}/data"
        active_paths = set(self.paths(release=self.release(snapshot_number)))
        superseded = []
        for write_dir in Folder(self.spark, data_dir).names():
            path = f"{data_dir}/{write_dir}"
            if (
                path not in active_paths
                and _folder_snapshot_number(write_dir) <= snapshot_number
            ):
                partition_paths = {
                    f"{path}/{name}" for name in Folder(self.spark, path).names()
                }
                superseded += (
                    sorted(partition_paths - active_paths)
                    if partition_paths & active_paths
                    else [path]
                )
        return superseded

    def read(
        self, partitions: Iterable[str] | None = None, release: Snapshot | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. Other partitions are pruned before file listing."""
        release = release or self.release()
        if release.schema is None:
            raise FileNotFoundError(f"no table was published at {self.location}")
        return self._read_files(
            self.paths(partitions, release), StructType.fromJson(release.schema)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        if not self.holds_batch(batch_id):
            self.publish(self.draft(df), partitions, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows in new directories, leaving the existing ones unchanged."""
        if self.holds_batch(batch_id):
            return
        existing_dirs = self._release_beside(df.schema).folders
        staged = self.draft(df)
        updated_dirs = {
            partition: existing_dirs.get(partition, []) + dirs
            for partition, dirs in staged.folders.items()
        }
        self._record(Snapshot(staged.schema, existing_dirs | updated_dirs, batch_id))

    def recreate(self, schema: StructType) -> None:
        """Recreate the table with the given schema and no rows."""
        self._record(Snapshot(schema.toNullable().jsonValue()))

    def draft(self, df: DataFrame) -> Snapshot:
        """Stage rows without committing them, so they can be read back and validated first."""
        write_dir = f"data/{self.release_number() + 1:08d}-{uuid4().hex[:12]}"
        path = f"{self.location}/{write_dir}"
        schema = df.schema.toNullable().jsonValue()
        log.info("writing %s", path)
        if self.part is None:
            df.write.parquet(path)
            return Snapshot(schema, {DEFAULT_PARTITION: [write_dir]})
        self._write_parts(
            df.withColumn(
                PARTITION_FOLDER, coalesce(self.part, lit(DEFAULT_PARTITION))
            ),
            path,
        )
        dir_names = Folder(self.spark, path).names()
        return Snapshot(
            schema,
            {name.partition("=")[2]: [f"{write_dir}/{name}"] for name in dir_names},
        )

    def publish(
        self,
        staged: Snapshot,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Commit a staged snapshot, overwriting the table or `partitions`. Those with no staged rows become empty."""
        partition_dirs = staged.folders
        if partitions is not None:
            truncated = {partition: [] for partition in partitions}
            if unexpected_partitions := sorted(
                partition_dirs.keys() - truncated.keys()
            ):
                raise ValueError(
                    f"rows of {unexpected_partitions} can't replace {sorted(truncated)}"
                )
            partition_dirs = (
                self._release_beside(StructType.fromJson(staged.schema)).folders
                | truncated
                | partition_dirs
            )
        self._record(Snapshot(staged.schema, partition_dirs, batch_id))

    def create_view(self, name: str) -> None:
        """Create or replace a catalog view over the current snapshot."""
        dtypes = self.read([]).dtypes
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(column)}"
            for column, dtype in dtypes
        )
        selects = [f"SELECT {null_columns} WHERE false"]
        for partition in self.parts():
            # Select the partition value as a literal so that filters on it prune the other partitions.
            literals = (
                {self.part: f"nullif({partition!r}, {DEFAULT_PARTITION!r})"}
                if isinstance(self.part, str)
                else {}
            )
            select_list = ", ".join(
                literals.get(column, _quote_identifier(column)) for column, _ in dtypes
            )
            selects += [
                f"SELECT {select_list} FROM parquet.{_quote_identifier(path)}"
                for path in self.paths([partition])
            ]
        qualified_name = ".".join(map(_quote_identifier, name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS {' UNION ALL '.join(selects)}"
        )

    def _release_beside(self, schema: StructType) -> Snapshot:
        """Validate that `schema` matches the table's schema and return the current snapshot."""
        current = self.release()
        if (
            current.schema
            and StructType.fromJson(current.schema).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"the new rows don't have the columns and types of {self.location}"
            )
        return current

    def _record(self, release: Snapshot) -> None:
        current = self.release()
        batch_id = current.batch_id if release.batch_id is None else release.batch_id
        release = replace(release, batch_id=batch_id, name=self.name or current.name)
        self._releases.create_text(
            _snapshot_filename(self.release_number() + 1), json.dumps(asdict(release))
        )
        if release.name:
            self.create_view(release.name)

    def _write_parts(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        df.hint("rebalance", PARTITION_FOLDER).write.partitionBy(
            PARTITION_FOLDER
        ).parquet(path)

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _snapshot_filename(number: int) -> str:
    return f"{number:08d}.json"


def _folder_snapshot_number(directory: str) -> int:
    """Return the number of the snapshot that a data directory was written for."""
    return int(directory.removeprefix("data/").partition("-")[0])
