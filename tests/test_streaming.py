"""Test that streaming results match batch results regardless of arrival order or interruptions."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from pulselake.insights.sql import PULSE_BY_STAGE
from pulselake.plans.queries import read_all_reports
from pulselake.plans.sql import REJECTS, STAGED_POINTS
from pulselake.sources.dataset import Dataset
from pulselake.streaming import insights, loads, monitors, sql
from pulselake.streaming.replay import deliveries, replay_raw, replay_responses
from pulselake.streaming.runner import run_available_now
from pulselake.warehouse.layout import CHECK_RESULTS, RAW, REJECTED_POINTS, STAGING
from pulselake.warehouse.table import Table
from tests.comparing import assert_same_rows, run_sql
from tests.rows import FEEDS, TWO_WEEK_RAW_ROWS, make_raw_points_df, collect_sorted_rows
from tests.task_metrics import measure_rows_per_task


def scattered(df, num_batches=3):
    """Randomly split ``df`` into batches so that versions and duplicates arrive separately and out of order."""
    return df.randomSplit([1.0] * num_batches, seed=4)


def collect_batch_snapshots(spark, warehouse, job, table, batches, *columns):
    """Replay ``batches`` in order and return the rows of ``table`` after each one."""
    return [
        collect_sorted_rows(
            replay_raw([make_raw_points_df(spark, rows)], warehouse, job)[table].read(),
            *columns,
        )
        for rows in batches
    ]


@contextmanager
def power_cut_after_writing():
    """Make a stream fail after it writes a micro-batch but before it commits the checkpoint."""
    original_rewrite_days = Table.rewrite_days

    def write_then_fail(*args):
        original_rewrite_days(*args)
        raise RuntimeError("power cut")

    with patch.object(Table, "rewrite_days", write_then_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield


parametrize_jobs_with_sql = pytest.mark.parametrize(
    "job, table, statement",
    [
        pytest.param(loads.maintain_staging, STAGING, STAGED_POINTS, id="staging"),
        pytest.param(
            insights.track_step_goal,
            insights.GOALS_REACHED,
            sql.GOALS_REACHED,
            id="goals",
        ),
        pytest.param(
            insights.track_nights, insights.NIGHTS, sql.NIGHT_SPANS, id="nights"
        ),
        pytest.param(
            insights.track_heart_rate_by_stage,
            insights.STAGE_HEART_RATE,
            PULSE_BY_STAGE,
            id="pulse",
        ),
        pytest.param(
            monitors.count_load_quality,
            monitors.LOAD_QUALITY,
            sql.LOAD_QUALITY,
            id="quality",
        ),
    ],
)


@parametrize_jobs_with_sql
def test_result_is_independent_of_arrival_order(
    spark, warehouse, odd_data, job, table, statement
):
    replay_raw(scattered(Dataset(spark, odd_data).raw_points()), warehouse, job)
    assert_same_rows(warehouse[table].read(), run_sql(odd_data, statement))


@parametrize_jobs_with_sql
def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, odd_data, job, table, statement
):
    first_batch_df, second_batch_df = scattered(
        Dataset(spark, odd_data).raw_points(), 2
    )
    replay_raw([first_batch_df], warehouse, job)
    with power_cut_after_writing():
        replay_raw([second_batch_df], warehouse, job)
    replay_raw([second_batch_df.limit(0)], warehouse, job)
    assert_same_rows(warehouse[table].read(), run_sql(odd_data, statement))


def test_redelivered_responses_are_deduplicated_across_batches(
    spark, warehouse, odd_data
):
    responses_df = Dataset(spark, odd_data).feed_responses()
    replay_responses(
        [*scattered(responses_df, 2), responses_df],
        warehouse,
        partial(loads.receive_once, feeds=FEEDS),
    )
    assert_same_rows(
        warehouse[loads.RECEIVED_POINTS].read(),
        run_sql(odd_data, sql.POINTS_RECEIVED_ONCE),
    )
    assert_same_rows(
        warehouse[REJECTED_POINTS].read().drop("content"), run_sql(odd_data, REJECTS)
    )


def test_out_of_order_responses_produce_same_validated_reports(
    spark, warehouse, odd_data
):
    responses_df = Dataset(spark, odd_data).feed_responses()
    replay_responses(
        scattered(responses_df, 2),
        warehouse,
        partial(loads.maintain_warehouse, feeds=FEEDS),
    )
    assert_same_rows(
        read_all_reports(warehouse), run_sql(odd_data, sql.REPORTS_FROM_RESPONSES)
    )
    assert warehouse[CHECK_RESULTS].read().count() == 2 * 8


def test_written_but_uncommitted_batch_is_not_double_counted(spark, warehouse):
    warehouse[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    with power_cut_after_writing():
        run_available_now(
            monitors.count_load_quality(warehouse[RAW].stream(), warehouse)
        )
    run_available_now(monitors.count_load_quality(warehouse[RAW].stream(), warehouse))
    assert collect_sorted_rows(
        warehouse[monitors.LOAD_QUALITY].read(), "row_count"
    ) == [(1,), (4,), (5,), (7,)]


def test_revisions_update_then_retract_reached_goal(spark, warehouse):
    def make_steps_row(version, start, value):
        return 1, "steps", f"2024-01-0{version}", f"2024-01-01 {start}", None, value

    batches = [
        [make_steps_row(2, "08:00", 6000), make_steps_row(2, "18:00", 4000)],
        [make_steps_row(3, "08:00", 10000)],
        [make_steps_row(4, "08:00", None)],
    ]
    snapshots = collect_batch_snapshots(
        spark,
        warehouse,
        insights.track_step_goal,
        insights.GOALS_REACHED,
        batches,
        "reached_at",
    )
    assert snapshots == [[("2024-01-01 18:00:00",)], [("2024-01-01 08:00:00",)], []]


def test_late_segment_merges_nights_days_apart_and_revision_splits_them(
    spark, warehouse
):
    def make_sleep_row(version, start, end):
        return (
            1,
            "sleep",
            f"2024-02-0{version}",
            f"2024-01-{start}",
            end and f"2024-01-{end}",
            4,
        )

    batches = [
        [
            make_sleep_row(1, "01 22:00", "01 23:30"),
            make_sleep_row(1, "04 12:00", "04 13:00"),
            make_sleep_row(1, "07 00:30", "09 06:00"),
        ],
        [make_sleep_row(2, "02 00:30", "06 23:30")],
        [make_sleep_row(3, "02 00:30", None)],
    ]
    snapshots = collect_batch_snapshots(
        spark, warehouse, insights.track_nights, insights.NIGHTS, batches
    )
    assert len(snapshots[0]) == 3 and snapshots[2] == snapshots[0]
    assert snapshots[1] == [(1, "2024-01-01 22:00:00", "2024-01-09 06:00:00", 4)]


def test_heart_rate_matches_multi_day_segment_until_reassigned_to_later_segment(
    spark, warehouse
):
    def make_raw_row(metric, start, end, value):
        return 1, metric, "2024-02-01", f"2024-01-{start}", f"2024-01-{end}", value

    batches = [
        [
            make_raw_row("sleep", "01 22:00", "06 00:00", 4),
            make_raw_row("heart_rate", "05 03:00", "05 03:00", 50),
        ],
        [make_raw_row("heart_rate", "03 03:00", "03 03:00", 70)],
        [make_raw_row("sleep", "02 23:00", "03 04:00", 5)],
    ]
    job = insights.track_heart_rate_by_stage
    table = insights.STAGE_HEART_RATE
    assert collect_batch_snapshots(
        spark, warehouse, job, table, batches, "date", "sleep_stage", "avg_bpm"
    ) == [
        [("2024-01-01", "light", 50)],
        [("2024-01-01", "light", 60)],
        [("2024-01-01", "light", 50), ("2024-01-02", "deep", 70)],
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (loads.maintain_staging, STAGING),
        (insights.track_step_goal, insights.GOALS_REACHED),
        (insights.track_nights, insights.NIGHTS),
        (insights.track_heart_rate_by_stage, insights.STAGE_HEART_RATE),
    ],
)
def test_batch_does_not_rewrite_unaffected_partitions(spark, warehouse, job, table):
    table_dir = Path(
        replay_raw([make_raw_points_df(spark, TWO_WEEK_RAW_ROWS)], warehouse, job)[
            table
        ].path
    )
    files_before = set(table_dir.glob("*/*.parquet"))
    next_month_rows = [
        (*row[:2], *(ts.replace("2024-01", "2024-02") for ts in row[2:5]), row[5])
        for row in TWO_WEEK_RAW_ROWS
    ]
    replay_raw([make_raw_points_df(spark, next_month_rows)], warehouse, job)
    assert files_before and files_before < set(table_dir.glob("*/*.parquet"))


def test_idle_feed_becomes_stale_when_any_row_advances_extraction_time(
    spark, warehouse
):
    def replay_and_get_staleness(*row):
        replay_raw(
            [make_raw_points_df(spark, [row])], warehouse, monitors.watch_freshness
        )
        return collect_sorted_rows(
            monitors.get_current_freshness(warehouse), "subject_id", "is_stale"
        )

    assert replay_and_get_staleness(
        1, "steps", "2024-01-04", "2024-01-01", None, 1
    ) == [(1, False)]
    assert replay_and_get_staleness(2, "calories", "2024-01-05", None, None, 1) == [
        (1, True)
    ]
    assert replay_and_get_staleness(
        1, "steps", "2024-01-02", "2024-01-02", None, 1
    ) == [(1, False)]


def test_deliveries_contain_each_row_exactly_once(spark):
    assert [
        batch_df.count()
        for batch_df in deliveries(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    ] == [16, 0, 1]


def test_awake_heart_rates_are_stored_but_not_reshuffled_for_sleep_join(
    spark, warehouse
):
    def make_raw_row(metric, start, end, value):
        return 1, metric, "2024-02-01", f"2024-01-{start}", f"2024-01-{end}", value

    awake_times = [
        f"01 12:{minute:02}:{second:02}" for minute in range(60) for second in range(60)
    ]
    night_bpm_by_time = {
        "01 22:29": 99,
        "01 22:30": 50,
        "01 23:59": 52,
        "02 00:00": 54,
        "02 06:09": 56,
        "02 06:10": 99,
    }
    heart_rate_rows = [
        make_raw_row("heart_rate", ts, ts, bpm)
        for ts, bpm in (dict.fromkeys(awake_times, 90) | night_bpm_by_time).items()
    ]
    batch_df = make_raw_points_df(
        spark, [make_raw_row("sleep", "01 22:30", "02 06:10", 4), *heart_rate_rows]
    )
    stages = measure_rows_per_task(
        spark,
        lambda: replay_raw([batch_df], warehouse, insights.track_heart_rate_by_stage),
    )
    assert collect_sorted_rows(warehouse[insights.STAGE_HEART_RATE].read()) == [
        (1, "2024-01-01", "light", 53, 4)
    ]
    assert sum(map(sum, stages)) < 2.5 * len(awake_times)
