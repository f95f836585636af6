"""Read a directory of input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

The directory may also be a warehouse root. Stored layers are then read directly instead of being
derived from ``raw_points.parquet``, so a dashboard can read a few days of a report without scanning points.
Likewise, landed responses and catalogs are used in place of ``feed_responses`` and ``source_catalogs``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.operators.staging import staged_points
from pulselake.periods import ALL_TIME, Period
from pulselake.session import materialize
from pulselake.sources.feeds import Feed, load_feeds
from pulselake.sources.folders import Folder
from pulselake.sources.landing import LandingZone
from pulselake.warehouse.layout import (
    RAW,
    REPORTS,
    STAGING,
    Warehouse,
    expand_to_table_grain,
)
from pulselake.warehouse.table import Table, TableSpec


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` with explicit schemas."""

    spark: SparkSession
    folder: str

    def raw_points(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the append-only log (one row per point per extraction). Only ``ALL_TIME`` includes null start times."""
        if table := self._stored(RAW):
            return table.read(period)
        raw_df = self._read("raw_points", schemas.RAW_POINTS)
        return (
            raw_df
            if period == ALL_TIME
            else raw_df.filter(period.holds(F.col("start_time")))
        )

    def points(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the latest staged version of each point that starts within ``period``."""
        table = self._stored(STAGING)
        return table.read(period) if table else staged_points(self.raw_points(period))

    def report(self, spec: TableSpec, period: Period = ALL_TIME) -> DataFrame:
        """Return the report for ``spec``, expanding ``period`` to full days or weeks."""
        table = self._stored(spec)
        expanded_period = expand_to_table_grain(period, spec)
        return (
            table.read(expanded_period)
            if table
            else REPORTS[spec](self.points(expanded_period))
        )

    def layers(self) -> dict[TableSpec, DataFrame]:
        """Return every layer in full, from raw to reports. If staging is not stored, materialize it once for reuse."""
        points_df = (
            self.points() if self._stored(STAGING) else materialize(self.points())
        )
        reports = {
            spec: self.report(spec) if self._stored(spec) else REPORTS[spec](points_df)
            for spec in REPORTS
        }
        return {RAW: self.raw_points(), STAGING: points_df} | reports

    def feed_responses(self) -> DataFrame:
        """Read the API responses. Redelivered responses appear as exact duplicate rows."""
        return self._answers("feed_responses", self._warehouse.responses)

    def run_requests(self) -> DataFrame:
        """Read the extraction run parameters exactly as submitted."""
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def source_catalogs(self) -> DataFrame:
        """Read the periodic snapshots of each account's available feeds."""
        return self._answers("source_catalogs", self._warehouse.catalogs)

    def subjects(self) -> DataFrame:
        """Read one row per open account. Closed accounts are absent, but their points are retained."""
        return self._read("subjects", schemas.SUBJECTS)

    def device_models(self) -> DataFrame:
        """Read the device lookup table, with one row per model."""
        return self._read("device_models", schemas.DEVICE_MODELS)

    def feeds(self) -> list[Feed]:
        """The feeds that ingestion loads. As they are kept by hand, ``metric_feeds.csv`` will do as well."""
        name = (
            "metric_feeds.csv"
            if "metric_feeds.csv" in Folder(self.spark, self.folder)
            else "metric_feeds.parquet"
        )
        return load_feeds(self.spark, f"{self.folder}/{name}")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _stored(self, spec: TableSpec) -> Table | None:
        table = self._warehouse[spec]
        return table if table.exists() else None

    def _answers(self, table_name: str, landing: LandingZone) -> DataFrame:
        return (
            landing.subfolder("*").read()
            if landing.exists()
            else self._read(table_name, landing.columns)
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
