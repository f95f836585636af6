"""A Parquet table partitioned by day.

Writes use Spark's built-in writer, which commits a partition only after every task has finished.
A job can therefore read the partitions it overwrites, and a lost executor causes a retry but no data loss.
Commits are not atomic across partitions, so a table must have one writer at a time. If that writer
is killed, the next one completes any in-progress commit and ignores all other orphaned files.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulselake.functions.times import utc_midnight, utc_date
from pulselake.operators.frames import union_by_name
from pulselake.periods import ALL_TIME, Period
from pulselake.quality.rules import Rule
from pulselake.sources.folders import Folder, unique_attempt_options, read_partitions

log = logging.getLogger(__name__)

# Spark's name for the partition of rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark stages new partitions in a hidden folder with this prefix and adds a success marker before committing them.
_SWAP_FOLDER = ".spark-staging-"
_COMPLETE = "_SUCCESS"
_RECOVERED = "_RECOVERED"

# Up to this many days, each task can write one file per day without producing small files.
_FEW_DAYS_THRESHOLD = 3


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``day`` names the partition column. If ``time`` is set, it is that timestamp's UTC date, added on
    write and hidden on read; otherwise it is one of ``columns``. Log tables have no ``key``. Files
    are sorted by ``cluster`` and then by the remaining key columns.
    """

    name: str
    columns: str
    day: str
    time: str | None = None
    key: tuple[str, ...] = ()
    cluster: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, {self.day} DATE" if self.time else self.columns

    @property
    def order(self) -> list[str]:
        return list(dict.fromkeys([self.day, *self.cluster, *self.key]))

    def row_day(self) -> Column:
        return utc_date(self.time) if self.time else F.col(self.day)

    def row_instant(self) -> Column:
        return F.col(self.time) if self.time else utc_midnight(self.day)


class Table:
    """A table defined by ``spec`` and stored at ``<root>/<spec.name>``. It reads as empty until first written."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    def read(self, period: Period = ALL_TIME, *, with_day: bool = False) -> DataFrame:
        """Read the rows in ``period``, listing and scanning only the partitions that overlap it.

        ``with_day`` includes the hidden partition column so that downstream filters can also prune partitions.
        """
        if period == ALL_TIME:
            paths = [self.path] if self._partitions() else []
        else:
            paths = [f"{self.path}/{self._partition(day)}" for day in self.days(period)]
        df = read_partitions(self.spark, self.path, paths, self.spec.stored_columns)
        if period != period.whole_days():
            df = df.filter(period.holds(self.spec.row_instant()))
        return df.select(*(self._stored_schema if with_day else self.schema).names)

    def read_for_update(
        self, period: Period = ALL_TIME, *, with_day: bool = False
    ) -> DataFrame:
        """Recover any interrupted commit, then :meth:`read`. Use this for read-modify-write operations."""
        self._recover()
        return self.read(period, with_day=with_day)

    def stream(self, **options: str | int) -> DataFrame:
        """Read an append-only table as a stream, passing ``options`` to the file source."""
        self.create()
        reader = self.spark.readStream.schema(self.spec.stored_columns).options(
            **options
        )
        return reader.parquet(self.path).select(*self.schema.names)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._folder.exists()

    def days(self, period: Period = ALL_TIME) -> list[date]:
        """Return the sorted dates in ``period`` that have a partition."""
        stored_days = (
            date.fromisoformat(value)
            for value in self._partitions()
            if value != _NULL_PARTITION
        )
        return sorted(day for day in stored_days if day in period)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by day and cluster columns, splitting skewed groups across tasks."""
        return df.withColumn(self.spec.day, self.spec.row_day()).hint(
            "rebalance", self.spec.day, *self.spec.cluster
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing rows."""
        self._recover()
        self._writer(self.spread(df)).mode("append").parquet(self.path)

    def create(self) -> None:
        """Write an empty file if the table has no partitions, for readers that need a schema."""
        if not self._partitions():
            self._write_no_rows(_NULL_PARTITION, "append")

    def rebuild(self, df: DataFrame, *, is_spread: bool = False) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table. See :meth:`replace`."""
        self._recover()
        mode = "overwrite" if self._partitions() else "append"
        writer = self._writer(df if is_spread else self.spread(df))
        writer.mode(mode).option("partitionOverwriteMode", "static").parquet(self.path)

    def replace(
        self,
        df: DataFrame,
        period: Period,
        predicate: Column | None = None,
        *,
        is_spread: bool = False,
    ) -> None:
        """Replace existing rows matching ``period`` and ``predicate`` with the rows of ``df`` that match both.

        The period may start or end mid-day, and ``df`` may be empty. All other rows are preserved; those in
        affected partitions are copied without a shuffle. Keyed rows are already evenly partitioned by
        deduplication, so they are not rebalanced when the period spans only a few days. ``is_spread`` also
        skips the rebalance; set it when each partition of ``df`` already covers only a few days.
        """
        in_scope = period.holds(self.spec.row_instant())
        if predicate is not None:
            in_scope &= predicate.eqNullSafe(True)
        days = period.whole_days()
        retained_dfs = (
            []
            if predicate is None and period == days
            else [self.read_for_update(days).filter(~in_scope)]
        )
        is_short_keyed_write = self.spec.key and days.day_count() <= _FEW_DAYS_THRESHOLD
        new_df = df.filter(in_scope)
        self.rewrite_days(
            days,
            new_df if is_spread or is_short_keyed_write else self.spread(new_df),
            *retained_dfs,
        )

    def rewrite_days(
        self, days: Period, *dfs: DataFrame, undated: bool = False
    ) -> None:
        """Overwrite the partitions for ``days`` with the union of ``dfs``.

        The inputs must fall within those days and be rebalanced with :meth:`spread`. Existing rows in them must
        come from :meth:`read_for_update`. If ``undated`` is set, the null partition is also overwritten.
        """
        self._recover()
        partitions = self.days(days) + (
            [_NULL_PARTITION]
            if undated and _NULL_PARTITION in self._partitions()
            else []
        )
        old_files = {
            day: self._folder.any_file_in(self._partition(day)) for day in partitions
        }
        self._writer(*dfs).mode("overwrite" if old_files else "append").parquet(
            self.path
        )
        # Dynamic partition overwrite skips partitions that receive no rows, so clear their stale files explicitly.
        for day, old_file in old_files.items():
            if old_file and old_file in self._folder:
                self._write_no_rows(day, "overwrite")

    def _recover(self) -> None:
        """Complete any interrupted commit, which may have deleted a partition without replacing it."""
        for name in self._folder.names_starting(_SWAP_FOLDER):
            staging_dir = Folder(self.spark, f"{self.path}/{name}")
            if _COMPLETE in staging_dir and _RECOVERED not in staging_dir:
                log.warning("completing the interrupted write %s", staging_dir.path)
                pending_paths = [
                    f"{staging_dir.path}/{partition}"
                    for partition in staging_dir.names()
                ]
                df = read_partitions(
                    self.spark,
                    staging_dir.path,
                    pending_paths,
                    self.spec.stored_columns,
                )
                self._writer(df).mode("overwrite").parquet(self.path)
                staging_dir.mark(_RECOVERED)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(self.spec.stored_columns)

    def _partition(self, day: date | str) -> str:
        return f"{self.spec.day}={day}"

    def _partitions(self) -> list[str]:
        """Return the partition values. Raise on any other folder entry to avoid overwriting unrelated data."""
        prefix = self._partition("")
        names = self._folder.names()
        if unexpected := [name for name in names if not name.startswith(prefix)]:
            raise ValueError(
                f"{self.path} is not a table partitioned by {self.spec.day}: it holds {unexpected[0]}"
            )
        return [name.removeprefix(prefix) for name in names]

    def _write_no_rows(self, day: date | str, mode: str) -> None:
        empty_df = read_partitions(
            self.spark, self.path, [], self.spec.stored_columns
        ).drop(self.spec.day)
        empty_df.write.mode(mode).parquet(f"{self.path}/{self._partition(day)}")

    def _writer(self, *dfs: DataFrame) -> DataFrameWriter:
        spec = self.spec
        stored_schema = self._stored_schema
        dated_dfs = (
            df if spec.day in df.columns else df.withColumn(spec.day, spec.row_day())
            for df in dfs
        )
        output_df = union_by_name(
            df.select(*stored_schema.names) for df in dated_dfs
        ).to(stored_schema)
        writer = output_df.sortWithinPartitions(*spec.order).write.partitionBy(spec.day)
        return writer.options(
            partitionOverwriteMode="dynamic",
            compression="zstd",
            **unique_attempt_options(),
        )
