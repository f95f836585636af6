"""Long-term Parquet archive of the raw log, partitioned by metric and month."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulselake import schemas
from pulselake.functions.times import MICROSECOND, utc_date
from pulselake.periods import RunWindow
from pulselake.sources.folders import Folder, unique_attempt_options, read_partitions

ARCHIVE_COLUMNS = f"{schemas.RAW_POINTS}, file_month STRING"
_PARTITION_COLUMNS = ("data_type", "file_month")


def write_archive(raw_df: DataFrame, root: str) -> None:
    """Append rows with a non-null ``start_time`` to the archive, partitioned by metric and UTC month (``YYYY-MM``)."""
    (
        raw_df.filter(F.col("start_time").isNotNull())
        .withColumn(
            "file_month",
            F.substring_index(utc_date("start_time").cast("string"), "-", 2),
        )
        .hint("rebalance", *_PARTITION_COLUMNS)
        .write.mode("append")
        .options(**unique_attempt_options())
        .partitionBy(*_PARTITION_COLUMNS)
        .parquet(root)
    )


def read_archive(
    spark: SparkSession, root: str, metrics: Collection[str], window: RunWindow
) -> DataFrame:
    """Read the archived rows for ``metrics`` that start within ``window``, including ``file_month``.

    Partitions for other metrics and months are pruned before file listing. Missing partitions are skipped.
    """
    partition_paths = [
        month_path
        for metric, metric_path in _partitions(spark, root).items()
        if metric in metrics
        for month, month_path in _partitions(spark, metric_path).items()
        if _overlaps_month(window, month)
    ]
    df = read_partitions(spark, root, partition_paths, ARCHIVE_COLUMNS)
    return df.filter(window.holds(F.col("start_time"))).select(
        *StructType.fromDDL(ARCHIVE_COLUMNS).names
    )


def _partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value to its ``column=value`` directory under ``path``."""
    return {
        unquote(name.partition("=")[2]): f"{path}/{name}"
        for name in Folder(spark, path).names()
    }


def _overlaps_month(window: RunWindow, month: str) -> bool:
    return (not window.start or f"{window.start:%Y-%m}" <= month) and (
        not window.end or month <= f"{window.end - MICROSECOND:%Y-%m}"
    )
