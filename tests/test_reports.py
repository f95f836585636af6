"""Test staging, report and dashboard tables against hand-calculated expected values."""

import zoneinfo

import pytest

from pulselake.insights import activity, days, heart, sleep
from pulselake.operators.reports import daily_metrics, sleep_stage_hours, weekly_metrics
from pulselake.operators.staging import staged_points
from pulselake.periods import RunWindow, to_instant
from tests.rows import (
    TWO_WEEK_RAW_ROWS,
    make_raw_points_df,
    collect_sorted_rows,
    make_input_df,
)


@pytest.fixture
def staged(spark):
    return staged_points(
        make_raw_points_df(spark, TWO_WEEK_RAW_ROWS),
        RunWindow.between("2024-01-01", "2024-01-15"),
    )


def test_staging_keeps_latest_versions_within_half_open_window(staged):
    assert staged.count() == 15
    assert collect_sorted_rows(staged.filter("data_type = 'steps'"), "value") == [
        (300,),
        (700,),
        (4500,),
        (5500,),
    ]


def test_deduplication_breaks_ties_by_end_time_then_value_desc_nulls_last(spark):
    versions = [
        ("2024-01-01 01:00", 9),
        ("2024-01-01 02:00", None),
        ("2024-01-01 02:00", 2),
        (None, 99),
    ]
    raw_df = make_raw_points_df(
        spark,
        [(1, "steps", "2024-01-02", "2024-01-01", *version) for version in versions],
    )
    assert collect_sorted_rows(staged_points(raw_df), "end_time", "value") == [
        ("2024-01-01 02:00:00", 2)
    ]


def test_durations_truncate_to_whole_minutes_and_ignore_dst(spark):
    ends = [
        "2024-04-06 11:58:30",
        "2024-04-06 11:59:01",
        "2024-04-06 12:01:59",
        "2024-04-07 12:00:00",
        None,
    ]
    raw_df = make_raw_points_df(
        spark,
        [
            (subject_id, "sleep", "2024-05-01", "2024-04-06 12:00", end, 4)
            for subject_id, end in enumerate(ends)
        ],
    )
    durations = [
        hours
        for _, hours in collect_sorted_rows(
            staged_points(raw_df), "subject_id", "duration_hours"
        )
    ]
    assert durations == [-1 / 60, 0, 1 / 60, 24, None]


def test_daily_report(staged):
    assert collect_sorted_rows(
        daily_metrics(staged), "date", "data_type", "metric_value"
    ) == [
        ("2024-01-01", "heart_rate", 70),
        ("2024-01-01", "sleep", 1.5),
        ("2024-01-01", "steps", 10000),
        ("2024-01-02", "heart_rate", 52),
        ("2024-01-02", "sleep", 4.5),
        ("2024-01-03", "heart_rate", 0),
        ("2024-01-07", "steps", 300),
        ("2024-01-08", "steps", 700),
    ]


def test_weekly_report_averages_all_points_and_divides_sleep_by_recorded_days(staged):
    assert collect_sorted_rows(weekly_metrics(staged).drop("subject_id")) == [
        ("2024-01-01", "heart_rate", 48, 3),
        ("2024-01-01", "sleep", 3, 2),
        ("2024-01-01", "steps", 10300, 2),
        ("2024-01-08", "steps", 700, 1),
    ]


def test_sleep_stage_report(staged):
    assert collect_sorted_rows(sleep_stage_hours(staged).drop("subject_id")) == [
        ("2024-01-01", "light", 1.5),
        ("2024-01-02", None, 0.5),
        ("2024-01-02", "awake", 0.25),
        ("2024-01-02", "deep", 1),
        ("2024-01-02", "out_of_bed", 0.25),
        ("2024-01-02", "rem", 0.5),
        ("2024-01-02", "sleep", 2),
    ]


def test_heart_rate_on_stage_boundary_is_assigned_to_next_stage(staged):
    assert collect_sorted_rows(heart.aggregate_by_sleep_stage(staged)) == [
        (1, "2024-01-01", "light", 70, 2),
        (1, "2024-01-02", "deep", 52, 1),
    ]


def test_step_goal_threshold_is_inclusive(staged):
    progress_df = activity.compute_goal_progress(daily_metrics(staged))
    assert collect_sorted_rows(progress_df.filter("met"), "date", "goal_ratio") == [
        ("2024-01-01", 1)
    ]


def test_deep_to_rem_ratio_is_null_without_rem_sleep(staged):
    ratios_df = sleep.compute_deep_to_rem_ratio(sleep_stage_hours(staged))
    assert collect_sorted_rows(ratios_df, "date", "ratio") == [
        ("2024-01-01", None),
        ("2024-01-02", 2),
    ]


def test_stage_share_is_null_when_durations_sum_to_zero(spark):
    spans = [
        ("01 10:00", "01 10:06"),
        ("02 10:00", "02 10:12"),
        ("03 10:18", "03 10:00"),
    ]
    raw_df = make_raw_points_df(
        spark,
        [
            (1, "sleep", "2024-02-01", f"2024-01-{start}", f"2024-01-{end}", 4)
            for start, end in spans
        ],
    )
    assert collect_sorted_rows(
        sleep.compute_stage_shares(sleep_stage_hours(raw_df))
    ) == [(1, "light", 0, None)]


def test_sleep_session_spans_midnight(staged):
    assert collect_sorted_rows(sleep.nights(staged)) == [
        (1, "2024-01-01 23:00:00", "2024-01-02 05:01:00", 7, 1, 1, 0.5)
    ]


def test_awake_time_and_unknown_stages_reduce_sleep_efficiency(staged):
    asleep_hours = 5 + 59 / 3600
    actual = collect_sorted_rows(
        sleep.efficiency(staged), "asleep_hours", "awake_hours", "efficiency"
    )
    assert actual == [pytest.approx((asleep_hours, 0.5, asleep_hours / (6 + 1 / 60)))]


def test_detect_walks_merges_across_short_gaps_and_ignores_daily_totals(spark):
    spans = [
        ("00:00", "23:59", 9000),
        ("08:00", "08:04", 400),
        ("08:09", "08:10", 100),
        ("08:16", "08:25", 900),
    ]
    rows = [
        (1, "steps", "2024-01-02", f"2024-01-01 {start}", f"2024-01-01 {end}", steps)
        for start, end, steps in spans
    ]
    assert collect_sorted_rows(
        activity.detect_walks(make_raw_points_df(spark, rows))
    ) == [
        (
            1,
            "2024-01-01 08:00:00",
            "2024-01-01 08:10:00",
            pytest.approx(500),
            pytest.approx(50),
        )
    ]


def test_step_deduplication_prorates_point_overlapped_by_later_point(staged):
    first_day = collect_sorted_rows(activity.deduplicate_daily_steps(staged))[0]
    assert first_day == (1, "2024-01-01", 10000, pytest.approx(4500 / 2 + 5500))


def test_heart_rate_readings_are_time_weighted(spark):
    bpm_by_time = {
        "10:00": 60,
        "10:57": 140,
        "10:58": 140,
        "10:59": 140,
        "11:00": 60,
        "15:00": 60,
    }
    raw_df = make_raw_points_df(
        spark,
        [
            (1, "heart_rate", "2024-01-02", f"2024-01-01 {start}", None, bpm)
            for start, bpm in bpm_by_time.items()
        ],
    )
    assert collect_sorted_rows(heart.compute_zone_minutes(raw_df)) == [
        (1, "2024-01-01", 60, 64, 57, 0, 0, 3)
    ]


def test_sleep_midpoint_uses_circular_mean_across_local_midnight(spark):
    spans = [
        ("2024-01-01 11:00", "2024-01-01 17:00"),
        ("2024-01-02 15:00", "2024-01-02 21:00"),
    ]
    raw_df = make_raw_points_df(
        spark, [(1, "sleep", "2024-01-03", *span, 2) for span in spans]
    )
    subjects_df = make_input_df(
        spark, "subjects", [(1, None, "Asia/Tokyo", "2024-01-01")]
    )
    assert collect_sorted_rows(
        sleep.regularity(raw_df, subjects_df), "midpoint_hour", "regularity"
    ) == [pytest.approx((1, 0.75**0.5))]


def test_time_zone_falls_back_to_utc_unless_exact_iana_name(spark):
    zones = [
        "Asia/Kathmandu",
        "ROC",
        "Etc/GMT+5",
        "asia/tokyo",
        "JST",
        "+09:00",
        " Asia/Tokyo",
        "",
        None,
    ]
    subjects_df = make_input_df(
        spark,
        "subjects",
        [
            (subject_id, None, zone, "2024-01-01")
            for subject_id, zone in enumerate(zones)
        ],
    )
    raw_df = make_raw_points_df(
        spark,
        [
            (subject_id, "steps", "2024-01-02", "2024-01-01 18:15", None, 1)
            for subject_id in range(10)
        ],
    )
    local_hours = [
        row[1:]
        for row in collect_sorted_rows(
            days.with_local_time(raw_df, subjects_df),
            "subject_id",
            "zone_used",
            "local_hour",
        )
    ]
    assert local_hours == [
        ("Asia/Kathmandu", 0),
        ("ROC", 2),
        ("Etc/GMT+5", 13),
        *[("UTC", 18)] * 7,
    ]


def test_local_time_conversion_supports_all_iana_zones(spark):
    zones = list(enumerate(sorted(zoneinfo.available_timezones() - {"localtime"})))
    subjects_df = make_input_df(
        spark,
        "subjects",
        [(subject_id, None, zone, "2024-01-01") for subject_id, zone in zones],
    )
    raw_df = make_raw_points_df(
        spark,
        [
            (subject_id, "steps", "2024-07-02", "2024-07-01 12:00", None, 1)
            for subject_id, _ in zones
        ],
    )
    noon = to_instant("2024-07-01 12:00")
    expected = [
        (zone, noon.astimezone(zoneinfo.ZoneInfo(zone)).hour) for _, zone in zones
    ]
    assert (
        collect_sorted_rows(
            days.with_local_time(raw_df, subjects_df), "zone_used", "local_hour"
        )
        == expected
    )


def make_steps_df(spark, *points_per_subject):
    """Build raw step points on 2024-01-01, with one subject per list of ``(start, end, steps)`` tuples."""
    rows = (
        (
            subject_id,
            "steps",
            "2024-02-01",
            f"2024-01-01 {start}",
            end and f"2024-01-01 {end}",
            value,
        )
        for subject_id, points in enumerate(points_per_subject)
        for start, end, value in points
    )
    return make_raw_points_df(spark, rows)


def test_overlapping_steps_are_not_double_counted(spark):
    walk = ("10:00", "10:30", 3000)
    daily_total = ("00:00", "23:59", 10_000)
    cases = [
        ([walk, ("10:01", "10:40", 0), ("10:02", "10:03", -5)], 3000),
        ([walk, ("10:10", "10:40", 3000)], 4000),
        ([daily_total, ("10:00", "11:20", 8000)], 10_000),
        ([daily_total, ("10:00", "11:20", 8000), ("15:00", None, 4000)], 12_000),
        ([("00:00", "23:59", 10), walk, ("10:05", "10:15", 2500)], 3000),
    ]
    deduplicated_df = activity.deduplicate_daily_steps(
        make_steps_df(spark, *(points for points, _ in cases))
    )
    assert [
        steps
        for _, steps in collect_sorted_rows(deduplicated_df, "subject_id", "steps")
    ] == pytest.approx([steps for _, steps in cases])


def test_detect_walks_ignores_low_cadence_hourly_buckets(spark):
    points_df = make_steps_df(
        spark,
        [("10:00", "11:00", 5), ("11:00", "12:00", 7)],
        [("10:00", "10:30", 3000)],
    )
    assert collect_sorted_rows(
        activity.detect_walks(points_df), "subject_id", "steps_per_minute"
    ) == [(1, pytest.approx(100))]


def test_heart_rate_interval_spanning_midnight_is_split_between_days(spark):
    readings = [
        (1, "heart_rate", "2024-02-01", start, None, 60)
        for start in ("2024-01-01 23:50", "2024-01-02 00:20")
    ]
    worn_minutes = collect_sorted_rows(
        heart.compute_zone_minutes(make_raw_points_df(spark, readings)),
        "date",
        "worn_minutes",
    )
    assert worn_minutes == [("2024-01-01", 10), ("2024-01-02", 20)]
