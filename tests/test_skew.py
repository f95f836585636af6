"""Test that no task gets a skewed share of the raw log when a third of it is one account's data or one duplicated row."""

import shutil

import pytest
from pyspark.sql import functions as F

from pulselake.diagnostics import queries as diagnostics
from pulselake.functions.times import HOUR, MICROSECOND, WEEK
from pulselake.insights import queries as insights
from pulselake.models import queries as models
from pulselake.operators import skew
from pulselake.periods import to_instant
from pulselake.plans import queries as plans
from pulselake.quality import queries as quality
from pulselake.sources.dataset import Dataset
from pulselake.streaming import queries as streaming
from tests.odd_tables import SCHEMAS
from tests.task_metrics import measure_rows_per_task

# Simulate a cluster on small data: disable broadcast joins and partition coalescing, and lower the AQE size thresholds.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

QUERIES = [
    plans.stage_points,
    plans.weekly_report,
    plans.ingest_responses,
    plans.refresh_requested_windows,
    diagnostics.conflicting_versions,
    diagnostics.point_version_history,
    diagnostics.daily_report_restatements,
    diagnostics.overlapping_points,
    diagnostics.sync_lag_by_device,
    insights.heart_rate_by_sleep_stage,
    insights.heart_rate_by_activity_state,
    insights.heart_rate_resample,
    insights.resting_heart_rate_trend,
    insights.sleep_nights,
    insights.local_day_report,
    models.classify_sleep_stages,
    streaming.stream_current_points,
]


@pytest.fixture(scope="module", params=["one_account", "one_row"])
def flooded_data(spark, small_data, tmp_path_factory, request):
    return write_skewed_dataset(
        tmp_path_factory.mktemp(request.param),
        spark,
        small_data,
        4 * WEEK,
        request.param == "one_row",
    )


@pytest.fixture(scope="module")
def flooded_hour(spark, small_data, tmp_path_factory):
    return write_skewed_dataset(
        tmp_path_factory.mktemp("one_hour"), spark, small_data, HOUR, is_copy=False
    )


def write_skewed_dataset(output_dir, spark, small_data, duration, is_copy):
    raw_df = Dataset(spark, small_data).raw_points()
    for table in SCHEMAS.keys() - {"raw_points"}:
        shutil.copy(f"{small_data}/{table}.parquet", output_dir)
    num_skewed_rows = raw_df.count() // 2
    row_index = F.lit(num_skewed_rows // 2) if is_copy else F.col("id")
    start_micros = F.unix_micros(F.lit(to_instant("2026-03-01"))) + row_index.cast(
        "long"
    ) * (duration // MICROSECOND // num_skewed_rows)
    skewed_df = spark.range(num_skewed_rows).select(
        F.lit(raw_df.agg(F.mode("subject_id")).first()[0]).alias("subject_id"),
        F.when(F.lit(is_copy) | (row_index % 2 == 0), "heart_rate")
        .otherwise("sleep")
        .alias("data_type"),
        F.lit(to_instant("2026-03-01")).alias("extracted_at"),
        F.timestamp_micros(start_micros).alias("start_time"),
        F.timestamp_micros(start_micros + 10**8).alias("end_time"),
        (row_index / num_skewed_rows + 60).alias("value"),
    )
    raw_df.union(skewed_df).repartition(8).write.parquet(
        f"{output_dir}/raw_points.parquet"
    )
    return str(output_dir)


@pytest.fixture
def miniature(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    for name, value in SCALED_DOWN_CONF.items():
        session.conf.set(name, value)
    return session


def measure_max_task_share(spark, data_dir, query):
    stages = measure_rows_per_task(
        spark,
        lambda: query(spark, data_dir).write.format("noop").mode("overwrite").save(),
    )
    return max(map(max, stages)) / Dataset(spark, data_dir).raw_points().count()


def test_plain_repartition_by_account_is_skewed(miniature, flooded_data):
    def repartition_by_account(spark, data_dir):
        return Dataset(spark, data_dir).raw_points().repartition("subject_id")

    assert (
        measure_max_task_share(miniature, flooded_data, repartition_by_account) > 0.33
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_skewed_data_is_balanced_across_tasks(miniature, flooded_data, query):
    assert measure_max_task_share(miniature, flooded_data, query) < 0.1


@pytest.mark.parametrize(
    "query",
    [
        insights.heart_rate_by_sleep_stage,
        insights.heart_rate_by_activity_state,
        insights.heart_rate_zone_minutes,
        insights.resting_heart_rate_trend,
        insights.sleep_nights,
        models.classify_sleep_stages,
    ],
    ids=lambda query: query.__name__,
)
def test_single_hour_skew_is_balanced_across_tasks(miniature, flooded_hour, query):
    assert measure_max_task_share(miniature, flooded_hour, query) < 0.1


def test_staging_reads_each_shuffle_once(spark, small_data):
    def sum_task_metric(*metric_path):
        return sum(
            map(
                sum,
                measure_rows_per_task(
                    spark, lambda: plans.stage_points(spark, small_data), *metric_path
                ),
            )
        )

    assert sum_task_metric() == sum_task_metric(
        "Shuffle Write Metrics", "Shuffle Records Written"
    )


@pytest.mark.parametrize(
    "query",
    [quality.check_primary_keys, quality.layer_row_counts],
    ids=lambda query: query.__name__,
)
def test_cross_layer_checks_stage_raw_log_once(spark, small_data, capsys, query):
    query(spark, small_data).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_heart_rate_by_sleep_stage_stages_raw_log_once(spark, small_data, capsys):
    insights.heart_rate_by_sleep_stage(spark, small_data).explain()
    assert "FileScan" not in capsys.readouterr().out
