"""Consolidate per-month report tables into a single table partitioned by month."""

import logging
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from tillbook.operators.report import MONTH, sum_shown_amounts
from tillbook.sources.files import Folder
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import SCHEMAS, table_ddl

log = logging.getLogger(__name__)

_MONTH_SUFFIX = r"_([0-9]{6})"


def find_monthly_tables(
    spark: SparkSession, source_dir: str, prefix: str
) -> dict[str, str]:
    """Map each month to the path of its `<prefix>_yyyyMM` Parquet directory in `source_dir`."""
    matches = (
        re.fullmatch(re.escape(prefix) + _MONTH_SUFFIX, name)
        for name in Folder(spark, source_dir).names()
    )
    return {match[1]: f"{source_dir}/{match[0]}" for match in matches if match}


def consolidate(
    spark: SparkSession,
    source_dir: str,
    prefix: str,
    location: str,
    months_per_step: int = 24,
) -> StoredTable:
    """Copy the monthly tables missing from the target table at `location`, and return the target.

    Each batch of months is published only after it has been read back and its row counts and sums
    reconciled with the sources. A schema mismatch, or a source table containing rows from another
    month, raises `ValueError`.
    """
    table = StoredTable(spark, location, MONTH)
    existing_months = set(table.parts())
    source_paths = find_monthly_tables(spark, source_dir, prefix)
    missing_months = sorted(source_paths.keys() - existing_months)
    _check_schemas(spark, [source_paths[month] for month in missing_months])

    reader = spark.read.schema(table_ddl("closed_reports"))
    if not table.exists():
        table.recreate(reader.parquet().schema)
    for start in range(0, len(missing_months), months_per_step):
        batch_months = missing_months[start : start + months_per_step]
        source_df = reader.parquet(*(source_paths[month] for month in batch_months))
        draft = table.draft(source_df)
        source_month = regexp_extract(
            "_metadata.file_path", _MONTH_SUFFIX + "/[^/]+$", 1
        )
        _check_control_totals(
            _compute_control_totals(source_df, source_month),
            _compute_control_totals(table.read(release=draft), col(MONTH)),
        )
        table.publish(draft, batch_months)
        log.info("consolidated %s at %s", batch_months, location)
    return table


def _check_schemas(spark: SparkSession, paths: list[str]) -> None:
    @inheritable_thread_target(spark)
    def read_schema(path: str) -> set[tuple[str, str]]:
        return set(spark.read.parquet(path).dtypes)

    expected = set(SCHEMAS["closed_reports"].items())
    with ThreadPoolExecutor() as pool:
        schemas = pool.map(read_schema, paths)
    for path, actual in zip(paths, schemas, strict=True):
        if actual != expected:
            raise ValueError(
                f"{path} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
            )


def _compute_control_totals(df: DataFrame, month: Column) -> dict[str, list]:
    monthly_totals = df.groupBy(month).agg(
        count("*"), *sum_shown_amounts("gross", "tax", "net")
    )
    return {month: totals for month, *totals in monthly_totals.collect()}


def _check_control_totals(
    source: Mapping[str, list], target: Mapping[str, list]
) -> None:
    if mismatched_months := sorted(
        month for month in {*source, *target} if source.get(month) != target.get(month)
    ):
        raise ValueError(
            f"the control totals of {mismatched_months} differ from those of their source tables"
        )
