"""Test that jobs keep task sizes bounded, even in a session configured for a single task per stage."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from pulselake import session
from pulselake.plans import queries as plans
from pulselake.plans.refresh import refresh_staging
from pulselake.plans.runs import Run
from pulselake.quality.queries import quality_check_suite
from pulselake.session import bounded_tasks
from pulselake.sources.dataset import Dataset
from pulselake.streaming.loads import maintain_warehouse
from pulselake.streaming.replay import replay_responses
from pulselake.warehouse.layout import RAW, STAGING, Warehouse
from tests.rows import FEEDS, make_response_body, make_responses_df
from tests.task_metrics import measure_rows_per_task

NUM_POINTS = 24_000

SINGLE_TASK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session that runs one task per stage, with the task size limits scaled down to fit the test data."""
    monkeypatch.setattr(session, "TASK_FILE_BYTES", 64 * 2**10)
    monkeypatch.setattr(session, "TASK_SHUFFLE_BYTES", 64 * 2**10)
    single_task_session = spark.newSession()
    for name, value in SINGLE_TASK_CONF.items():
        single_task_session.conf.set(name, value)
    return single_task_session


@pytest.fixture(scope="module")
def made_up_log(spark, tmp_path_factory):
    """Write eight days of synthetic heart rate data for 50 subjects, one of whom does not sync until April."""
    data_dir = tmp_path_factory.mktemp("log")
    start_time = F.timestamp_millis(1_772_323_200_000 + 28_800 * F.col("id"))
    extracted_at_seconds = F.when(F.col("id") % 50 == 0, 1_776_000_000).otherwise(
        1_774_000_000
    )
    spark.range(0, NUM_POINTS, numPartitions=12).select(
        (F.col("id") % 50).alias("subject_id"),
        F.lit("heart_rate").alias("data_type"),
        F.timestamp_seconds(extracted_at_seconds).alias("extracted_at"),
        start_time.alias("start_time"),
        start_time.alias("end_time"),
        (60 + F.rand(1)).alias("value"),
    ).write.parquet(f"{data_dir}/raw_points.parquet")
    return str(data_dir)


def measure_max_task_share(spark, action):
    """Return the largest fraction of the points that any task of ``action`` reads from files or from a shuffle."""
    shuffle_reads = []
    input_reads = measure_rows_per_task(
        spark,
        lambda: shuffle_reads.extend(measure_rows_per_task(spark, action)),
        "Input Metrics",
        "Records Read",
    )
    return max(map(max, [*shuffle_reads, *input_reads])) / NUM_POINTS


def test_bounded_tasks_keeps_stricter_settings_and_restores_conf_on_error(coarse):
    coarse.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    conf_before = {name: coarse.conf.get(name) for name in SINGLE_TASK_CONF}
    with pytest.raises(InterruptedError), bounded_tasks(coarse.range(2**16)):
        assert coarse.conf.get("spark.sql.files.maxPartitionBytes") == "8k"
        assert coarse.conf.get("spark.sql.shuffle.partitions") == "8"
        raise InterruptedError
    assert {name: coarse.conf.get(name) for name in SINGLE_TASK_CONF} == conf_before


def test_changed_days_are_refreshed_in_small_tasks(coarse, made_up_log):
    assert (
        measure_max_task_share(
            coarse, lambda: plans.refresh_changed_days(coarse, made_up_log)
        )
        < 0.4
    )


def test_staging_shuffles_each_point_once(spark, made_up_log):
    warehouse = Warehouse.scratch(spark)
    raw_df = Dataset(spark, made_up_log).raw_points().coalesce(2)
    stages = measure_rows_per_task(
        spark, lambda: refresh_staging(warehouse, Run(), raw_df)
    )
    assert sum(map(sum, stages)) < 1.5 * NUM_POINTS
    assert warehouse[STAGING].read().count() == NUM_POINTS


def test_points_are_staged_and_checked_in_small_tasks(coarse, made_up_log):
    assert (
        measure_max_task_share(coarse, lambda: plans.stage_points(coarse, made_up_log))
        < 0.4
    )


def test_quality_check_suite_runs_in_small_tasks(coarse, made_up_log):
    assert (
        measure_max_task_share(
            coarse, lambda: quality_check_suite(coarse, made_up_log).collect()
        )
        < 0.4
    )


def test_batch_spanning_all_partitions_is_refreshed_in_small_tasks(coarse, made_up_log):
    warehouse = Warehouse.scratch(coarse)
    job = partial(maintain_warehouse, feeds=FEEDS)
    warehouse[RAW].add_untracked(Dataset(coarse, made_up_log).raw_points())
    batch_df = make_responses_df(
        coarse, [make_response_body(*((f"2026-03-0{day}", 100) for day in range(1, 9)))]
    )
    assert (
        measure_max_task_share(
            coarse, lambda: replay_responses([batch_df], warehouse, job)
        )
        < 0.4
    )
    assert warehouse[STAGING].read().count() == NUM_POINTS + 8
