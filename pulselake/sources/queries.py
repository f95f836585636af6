"""Predefined ingestion queries over the exported tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.metrics import SERIES_KEY, SLEEP, STEPS
from pulselake.operators.skew import join_lookup
from pulselake.periods import RunWindow
from pulselake.session import scratch_folder
from pulselake.sources.archive import read_archive, write_archive
from pulselake.sources.catalogs import explode_catalog_entries
from pulselake.sources.dataset import Dataset
from pulselake.sources.extraction import Fetch, extract
from pulselake.sources.landing import LandingZone
from pulselake.sources.requests import plan_requests
from pulselake.sources.responses import filter_accepted, decode_responses
from pulselake.sources.seeds import load_seed, write_seed

ARCHIVE_WINDOW = RunWindow.between("2026-01-15", "2026-03-29")


def plan_extraction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's status and, if valid, the nanosecond range to fetch from each feed."""
    dataset = Dataset(spark, data_dir)
    return plan_requests(dataset.run_requests(), dataset.feeds()).select(
        "request_id",
        "source_id",
        "subject_id",
        "status",
        "data_type",
        "start_nanos",
        "end_nanos",
        "range_id",
    )


def extract_responses(spark: SparkSession, data_dir: str, fetch: Fetch) -> DataFrame:
    """Fetch and land responses for valid run requests, then return the accepted points by request and feed."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds()
    landing = LandingZone.scratch(spark, schemas.EXTRACTED_RESPONSES)
    extract(dataset.run_requests(), feeds, fetch, landing)
    return filter_accepted(decode_responses(landing.read(), feeds)).select(
        "request_id",
        "source_id",
        "start_time",
        "subject_id",
        "data_type",
        "extracted_at",
        "end_time",
        "value",
    )


def list_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds in every account's landed catalogs, one row per entry."""
    landing = LandingZone.scratch(spark, schemas.SOURCE_CATALOGS).land(
        Dataset(spark, data_dir).source_catalogs()
    )
    return explode_catalog_entries(landing.read())


def enrich_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per subject and metric, enriched with device details from the CSV lookup table."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "lookup")
    write_seed(dataset.device_models(), f"{scratch_dir}/csv")
    models_df = load_seed(
        spark,
        f"{scratch_dir}/csv",
        schemas.DEVICE_MODELS,
        f"{scratch_dir}/device_models",
    )
    counts_df = dataset.points().groupBy(*SERIES_KEY).agg(F.count("*").alias("points"))
    counts_with_model_df = counts_df.join(
        dataset.subjects().select("subject_id", "model_code"), "subject_id", "left"
    )
    return join_lookup(counts_with_model_df, models_df, "model_code").select(
        *SERIES_KEY, "points", *models_df.columns
    )


def load_monthly_files(
    spark: SparkSession,
    data_dir: str,
    metrics: Collection[str] = (STEPS, SLEEP),
    window: RunWindow = ARCHIVE_WINDOW,
) -> DataFrame:
    """Archive the raw log by metric and month, then read back ``metrics`` for ``window``."""
    archive_dir = scratch_folder(spark, "archive")
    write_archive(Dataset(spark, data_dir).raw_points(), archive_dir)
    return read_archive(spark, archive_dir, metrics, window)
