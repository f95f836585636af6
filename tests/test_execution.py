"""Test the physical plan and session properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulselake.diagnostics import queries as diagnostics
from pulselake.insights import queries as insights
from pulselake.operators.running import with_running_aggregates
from pulselake.operators.staging import staged_points
from pulselake.session import (
    SHARED_FOLDER_SETTING,
    cached,
    run_concurrently,
    scratch_folder,
    setting,
    shared_folder,
)
from pulselake.sources.dataset import Dataset
from pulselake.sources.responses import filter_accepted, decode_responses
from pulselake.streaming.monitors import limit_state_partitions
from pulselake.warehouse.layout import STAGING
from pulselake.warehouse.queries import windowed_user_sql
from tests.rows import FEEDS


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def one_account(spark):
    """Return a single time series with a reading every ten seconds for a month."""
    timestamp = F.timestamp_seconds(10 * F.col("id"))
    columns = {
        "subject_id": F.lit(1),
        "data_type": F.lit("heart_rate"),
        "value": F.rand(1),
    }
    return spark.range(260_000).withColumns(
        columns | dict.fromkeys(["extracted_at", "start_time", "end_time"], timestamp)
    )


def get_max_partition_share(df):
    row_counts = [
        count
        for _, count, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    "query",
    [
        insights.heart_rate_by_sleep_stage,
        insights.heart_rate_by_activity_state,
        insights.heart_rate_resample,
        insights.sleep_hours_without_overlap,
        insights.sleep_nights,
        diagnostics.conflicting_versions,
        diagnostics.overlapping_points,
        diagnostics.daily_report_restatements,
    ],
)
def test_temporal_queries_avoid_joins_single_partitions_and_python_udfs(
    spark, small_data, plan_of, query
):
    assert not re.search(
        "Join|Cartesian|SinglePartition|BatchEvalPython",
        plan_of(query(spark, small_data)),
    )


@pytest.mark.parametrize("query", [insights.last_month_overview, windowed_user_sql])
def test_time_window_filter_is_pushed_down(spark, small_data, plan_of, query):
    pushed_filters = re.search("PushedFilters: .*", plan_of(query(spark, small_data)))[
        0
    ]
    assert (
        "GreaterThanOrEqual(start_time" in pushed_filters
        and "LessThan(start_time" in pushed_filters
    )


def test_metric_filter_is_pushed_down_and_deduplication_uses_partial_aggregation(
    spark, small_data, plan_of
):
    plan = plan_of(insights.step_goal_progress(spark, small_data))
    assert (
        "EqualTo(data_type,steps)" in plan and "partial_max(struct(extracted_at" in plan
    )


def test_decoding_parses_each_body_once_and_does_not_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        filter_accepted(
            decode_responses(Dataset(spark, small_data).feed_responses(), FEEDS)
        )
    )
    assert (
        plan.count("from_json") == 1
        and "Exchange" not in plan
        and "In(source_id" in plan
    )


def test_large_account_does_not_cause_partition_skew(warehouse, one_account):
    assert (
        get_max_partition_share(
            with_running_aggregates(
                one_account, ["subject_id"], F.sum, {"value": F.col("value")}
            )
        )
        < 0.34
    )
    assert (
        get_max_partition_share(warehouse[STAGING].spread(staged_points(one_account)))
        < 0.34
    )


def test_partition_count_is_limited_for_small_caches_and_streaming_state(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 2000):
        with cached(spark.range(100).select(F.col("id") % 10).distinct()) as small_df:
            assert small_df.rdd.getNumPartitions() == 1
        with limit_state_partitions(spark):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == max(
                80, spark.sparkContext.defaultParallelism
            )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_scratch_and_checkpoint_dirs_are_under_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert (
        scratch_folder(spark, "test").startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_run_concurrently_raises_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
