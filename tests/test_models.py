"""Validate model fits against brute-force solutions and predictions against held-out data."""

from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulselake.functions.points import is_valid_heart_rate
from pulselake.functions.times import DAY, HOUR
from pulselake.insights.sleep import nights
from pulselake.models import queries
from pulselake.models.anomalies import score_daily_anomalies
from pulselake.models.day_shapes import cluster_days
from pulselake.models.series import fit_robust_line, segment_series
from pulselake.models.sleep_stages import classify_stages
from pulselake.models.steps import forecast, predict_goal_probability
from pulselake.models.unrecorded_sleep import (
    MAX_SLEEPING_STEPS,
    detect_unrecorded_sleep,
)
from pulselake.operators.reports import daily_metrics
from pulselake.operators.sql import LAYERS
from pulselake.periods import RunWindow, to_instant
from pulselake.sources.dataset import Dataset
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_raw_points_df, collect_sorted_rows

CUTOFF = to_instant(queries.TRAINING_CUTOFF)
JANUARY = to_instant("2026-01-01")

DAILY_STEPS_SQL = f"""WITH {LAYERS},
step_days AS (
    SELECT subject_id, date, sum(value) AS steps, sum(if(hour(start_time) < 12, value, 0)) AS morning_steps
    FROM staged WHERE data_type = 'steps' AND value IS NOT NULL GROUP BY ALL
)"""

# odd_data is random and has no learnable signal, so accuracy is only checked on large_data.
parametrize_nonempty_datasets = pytest.mark.parametrize(
    "data", ["large_data", "odd_data"]
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_loss_gradient(days, values, endpoints):
    """Return the gradient of the loss with respect to the line's endpoints, which is zero at the minimum."""
    positions = (days - days[0]) / (days[-1] - days[0])
    residuals = values - (endpoints[0] + positions * (endpoints[1] - endpoints[0]))
    influence = residuals / np.hypot(1, residuals)
    return [influence @ (1 - positions), influence @ positions]


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 700),
        st.floats(30, 120) | st.sampled_from([55, 255, 32767]),
        min_size=7,
    )
)
def test_robust_line_has_zero_loss_gradient(history):
    days, values = map(np.array, zip(*sorted(history.items())))
    assert compute_loss_gradient(
        days, values, fit_robust_line(days, values)
    ) == pytest.approx([0, 0], abs=1e-7)


def test_robust_line_is_insensitive_to_extreme_outlier():
    days = np.arange(30)
    assert fit_robust_line(
        days, np.where(days == 3, 1e300, 50 + days / 29)
    ) == pytest.approx([50, 51], abs=0.2)


@parametrize_nonempty_datasets
def test_resting_trend_minimizes_loss_per_subject(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""WITH {LAYERS}
        SELECT subject_id, date, list(value ORDER BY value)[(count(*) + 9) // 10] AS bpm FROM staged
        WHERE data_type = 'heart_rate' AND value > 0 AND start_time BETWEEN '2025-01-01' AND extracted_at
        GROUP BY subject_id, date QUALIFY count(*) OVER (PARTITION BY subject_id) >= 7 ORDER BY date"""
    histories = run_sql(data_dir, sql).to_pandas().groupby("subject_id")
    trends = collect_sorted_rows(queries.robust_resting_trend(spark, data_dir))
    assert trends
    for (subject_id, history), trend in zip(histories, trends, strict=True):
        assert trend[:4] == (
            subject_id,
            len(history),
            str(history.date.min()),
            str(history.date.max()),
        )
        days = history.date.map(date.toordinal).to_numpy()
        assert compute_loss_gradient(
            days, history.bpm.to_numpy(), trend[4:]
        ) == pytest.approx([0, 0], abs=1e-7)


def find_optimal_changepoints(levels, min_length, penalty=1):
    """Find the lowest-cost segment boundaries by brute force. Break ties by fewest segments, then earliest splits."""
    split_positions = range(min_length, len(levels) - min_length + 1)
    split_counts = range(len(levels) // min_length)
    candidates = (
        (0, *splits, len(levels))
        for count in split_counts
        for splits in combinations(split_positions, count)
    )

    def sort_key(boundaries):
        cost = sum(
            penalty + (end - start) * levels[start:end].var()
            for start, end in pairwise(boundaries)
        )
        return round(cost, 9), len(boundaries), boundaries

    return min(
        (
            boundaries
            for boundaries in candidates
            if min(np.diff(boundaries)) >= min_length
        ),
        key=sort_key,
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=10))
def test_segmentation_matches_brute_force_including_ties(values):
    levels = np.array(values, dtype=float)
    assert (
        np.bincount(segment_series(levels, 2, 1)).tolist()
        == np.diff(find_optimal_changepoints(levels, 2)).tolist()
    )


def test_step_level_changes_match_brute_force_per_subject(spark, odd_data):
    daily_steps = run_sql(
        odd_data, f"{DAILY_STEPS_SQL} FROM step_days WHERE steps > 0 ORDER BY date"
    ).to_pandas()
    segments = [
        (subject_id, history.iloc[start:end])
        for subject_id, history in daily_steps.groupby("subject_id")
        for start, end in pairwise(
            find_optimal_changepoints(np.log(history.steps.to_numpy()), 7)
        )
    ]
    assert len(segments) > daily_steps.subject_id.nunique()
    assert collect_sorted_rows(queries.step_level_changes(spark, odd_data)) == [
        (
            subject_id,
            str(segment.date.min()),
            str(segment.date.max()),
            len(segment),
            pytest.approx(segment.steps.mean()),
        )
        for subject_id, segment in segments
    ]


@parametrize_nonempty_datasets
def test_days_are_assigned_to_nearest_stored_centroid(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    sql = f"WITH {LAYERS} SELECT *, hour(start_time) AS hour FROM staged WHERE data_type = 'steps' AND value > 0"
    hourly_steps = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot_table("value", ["subject_id", "date"], "hour", "sum", 0)
    )
    profiles = hourly_steps.reindex(columns=range(24), fill_value=0).div(
        hourly_steps.sum(axis=1), axis=0
    )
    assignments = to_pandas(
        queries.activity_day_clusters(spark, data_dir, f"{tmp_path}/shapes")
    )
    assignments = assignments.set_index(["subject_id", "date"]).sort_index()
    assert assignments.index.equals(profiles.index) and set(assignments.cluster_id) == {
        0,
        1,
        2,
        3,
    }

    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        [
            centroid
            for _, centroid in collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/shapes")
            )
        ],
        centroids,
    )
    np.testing.assert_allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.cluster_id],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "evenings", [[1], [1, 1, 1], [1, 2, 2, 3], [1] * 20 + [1.001, 1.002, 500] * 2]
)
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, evenings):
    rows = [
        (subject_id, "steps", JANUARY, JANUARY + hour * HOUR, None, steps)
        for subject_id, evening_steps in enumerate(evenings)
        for hour, steps in ((8, 9), (18, evening_steps))
    ]
    assignments = to_pandas(
        cluster_days(make_raw_points_df(spark, rows), f"{tmp_path}/shapes")
    )
    assert (
        set(assignments.cluster_id) == set(range(len(set(evenings))))
        and assignments.distance.max() < 1e-12
    )


@parametrize_nonempty_datasets
def test_forecast_covers_subjects_with_history_and_beats_mean_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sql = f"""{DAILY_STEPS_SQL},
        week AS (
            SELECT subject_id, unnest(range(DATE '2026-03-25', DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS date,
                   count(*) AS history_days, avg(steps) AS mean
            FROM step_days WHERE date < '2026-03-25' GROUP BY subject_id HAVING history_days >= 14
        )
        SELECT subject_id, date, history_days, steps AS actual_steps, mean
        FROM week LEFT JOIN step_days USING (subject_id, date)"""
    expected = run_sql(data_dir, sql)
    result_df = queries.forecast_daily_steps(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_steps"), expected.drop_columns("mean"))
    predictions = to_pandas(result_df).merge(expected.to_pandas())
    assert predictions.predicted_steps.between(0, 1e6).all()
    if data == "large_data":
        mae = (
            predictions[["predicted_steps", "mean"]]
            .sub(predictions.actual_steps, axis=0)
            .abs()
            .mean()
        )
        assert mae["predicted_steps"] <= 0.95 * mae["mean"]


def test_forecast_learns_weekend_effect_and_ignores_outliers_and_future_data(spark):
    def get_steps(day):
        return (
            1e300
            if day.day == 20 or day.month == 2
            else 3000 if day.weekday() >= 5 else 6000
        )

    days = [JANUARY + offset * DAY for offset in range(40)]
    negative_rows = [(2, "steps", day, day, day, -50) for day in days]
    raw_df = make_raw_points_df(
        spark,
        [(1, "steps", day, day, day, get_steps(day)) for day in days] + negative_rows,
    )
    forecast_df = forecast(daily_metrics(raw_df), date(2026, 2, 1), days=2)
    predictions = collect_sorted_rows(
        forecast_df, "subject_id", "date", "predicted_steps"
    )
    assert [steps for *_, steps in predictions] == pytest.approx(
        [3000, 6000, 0, 0], rel=0.2
    )


def test_points_after_cutoff_do_not_leak_into_forecast(spark, small_data):
    points_df = Dataset(spark, small_data).points()
    train_df = points_df.where(points_df.start_time < CUTOFF)
    actual_df, expected_df = (
        forecast(daily_metrics(df), queries.TRAINING_CUTOFF)
        for df in (points_df, train_df)
    )
    assert_same_rows(actual_df.drop("actual_steps"), expected_df.drop("actual_steps"))


@parametrize_nonempty_datasets
def test_goal_probability_ranks_days_meeting_goal_higher(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""{DAILY_STEPS_SQL}
        SELECT subject_id, date, morning_steps, steps >= 10000 AS met FROM step_days WHERE date >= '2026-03-25'"""
    result_df = queries.predict_step_goal(spark, data_dir)
    assert_same_rows(result_df.drop("probability"), run_sql(data_dir, sql))
    predictions = to_pandas(result_df)
    assert predictions.probability.between(0, 1).all()
    if data == "large_data":
        assert (
            predictions.probability[predictions.met].to_numpy()[:, None]
            > predictions.probability[~predictions.met].to_numpy()
        ).mean() >= 0.85


def test_points_from_noon_onward_do_not_leak_into_goal_probability(spark, small_data):
    points_df = Dataset(spark, small_data).points()
    noon = CUTOFF + DAY + 12 * HOUR
    perturbed_df = points_df.withColumn(
        "value",
        F.when(points_df.start_time >= noon, 9 * points_df.value).otherwise(
            points_df.value
        ),
    )
    prediction_dfs = (
        predict_goal_probability(df, queries.TRAINING_CUTOFF)
        for df in (points_df, perturbed_df)
    )
    assert_same_rows(
        *(df.where(df.date <= noon.date()).drop("met") for df in prediction_dfs)
    )


@parametrize_nonempty_datasets
def test_sleep_stage_accuracy_on_held_out_data(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""WITH {LAYERS}
        SELECT subject_id, s.start_time, count(*) AS samples, nullif(s.sleep_stage, 'sleep') AS recorded_stage
        FROM staged s JOIN staged h USING (subject_id)
        WHERE s.data_type = 'sleep' AND (s.value = 2 OR s.value IN (4, 5, 6) AND s.date >= '2026-03-25')
          AND h.data_type = 'heart_rate' AND h.value > 0 AND h.start_time >= s.start_time AND h.start_time < s.end_time
        GROUP BY ALL"""
    result_df = queries.classify_sleep_stages(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_stage"), run_sql(data_dir, sql))
    segments = to_pandas(result_df)
    assert set(segments.predicted_stage) <= {"light", "deep", "rem"}
    if data == "large_data":
        assert (
            segments.predicted_stage == segments.recorded_stage
        ).sum() >= 0.75 * segments.recorded_stage.count()


def test_held_out_stage_labels_do_not_leak_into_predictions(spark, small_data):
    points_df = Dataset(spark, small_data).points()
    is_held_out = (
        (points_df.data_type == "sleep")
        & points_df.value.isin(4, 5, 6)
        & (points_df.start_time >= CUTOFF)
    )
    masked_df = points_df.withColumn(
        "value", F.when(is_held_out, 2).otherwise(points_df.value)
    )
    assert_same_rows(
        *(
            classify_stages(df, CUTOFF).drop("recorded_stage")
            for df in (points_df, masked_df)
        )
    )


@pytest.mark.parametrize(
    "shown, precision", [(["steps", "heart_rate"], 0.9), (["steps"], 0.75)]
)
def test_sleep_detection_recovers_held_out_nights(spark, small_data, shown, precision):
    points_df = Dataset(spark, small_data).points()
    inferred = to_pandas(
        detect_unrecorded_sleep(points_df.where(points_df.data_type.isin(shown)))
    )
    held_out = to_pandas(nights(points_df)).assign(
        length=lambda night: (night.night_end - night.night_start) / HOUR
    )
    held_out = held_out[held_out.length.between(3, 16)]
    pairs = inferred.merge(held_out, on="subject_id")
    pairs = pairs[(pairs.sleep_start - pairs.night_start).abs() < 12 * HOUR]
    overlap = np.minimum(pairs.sleep_end, pairs.night_end) - np.maximum(
        pairs.sleep_start, pairs.night_start
    )
    overlap_hours = (overlap / HOUR).clip(lower=0).sum()
    assert (
        overlap_hours >= precision * pairs.hours.sum()
        and overlap_hours >= 0.75 * held_out.length.sum()
    )


def test_sleep_detection_requires_heart_rate_dip_without_steps_and_ignores_invalid_readings(
    spark,
):
    def make_heart_rate_rows(subject_id, night_bpm, invalid_readings=None):
        bpm_by_hour = {
            hour: night_bpm if 22 <= hour <= 29 else 75 for hour in range(48)
        } | (invalid_readings or {})
        return [
            (subject_id, "heart_rate", CUTOFF, JANUARY + hour * HOUR, None, bpm)
            for hour, bpm in bpm_by_hour.items()
        ]

    sleeping_rows = 2 * make_heart_rate_rows(1, 55, {23.5: 0, 24.5: None, 25.5: -1})
    sedentary_rows = make_heart_rate_rows(2, 70)
    walking_rows = make_heart_rate_rows(3, 55)
    walking_rows += [
        (3, "steps", CUTOFF, *[JANUARY + 22 * HOUR + half_hour * HOUR / 2] * 2, 500)
        for half_hour in range(15)
    ]
    inferred_df = detect_unrecorded_sleep(
        make_raw_points_df(spark, sleeping_rows + sedentary_rows + walking_rows)
    )
    assert collect_sorted_rows(
        inferred_df, "subject_id", "sleep_start", "sleep_end", "hours", "evidence"
    ) == [(1, "2026-01-01 21:30:00", "2026-01-02 05:45:00", 8.25, "heart_rate")]


def test_inferred_sleep_is_bounded_by_adjacent_walks_even_with_old_short_history(spark):
    first_day = to_instant("2020-01-01")
    walk_starts = [
        first_day + day * DAY + hour * HOUR
        for day in range(3)
        for hour in (7, 12, 17, 22)
    ]
    walk_starts.append(first_day + 2 * DAY + HOUR)
    inferred_df = detect_unrecorded_sleep(
        make_raw_points_df(
            spark,
            [
                (1, "steps", CUTOFF, start, start + HOUR / 2, 900)
                for start in walk_starts
            ],
        )
    )
    typical_night, late_night = collect_sorted_rows(
        inferred_df, "last_active", "sleep_start", "sleep_end", "habit_days"
    )
    assert typical_night[0] == "2020-01-01 22:30:00" < typical_night[
        1
    ] < "2020-01-02" and typical_night[2:] == ("2020-01-02 07:00:00", 3)
    assert late_night == (
        "2020-01-03 01:30:00",
        "2020-01-03 01:30:00",
        "2020-01-03 07:00:00",
        3,
    )


def test_inferred_sleep_does_not_overlap_walks(spark, large_data):
    walks_sql = f"""WITH {LAYERS} SELECT subject_id, start_time, greatest(start_time, end_time) AS end_time FROM staged
        WHERE data_type = 'steps' AND value > {MAX_SLEEPING_STEPS} AND coalesce(minutes, 0) < 180"""
    walks_by_subject = dict(
        list(run_sql(large_data, walks_sql).to_pandas().groupby("subject_id"))
    )
    inferred = collect_sorted_rows(
        queries.infer_unrecorded_sleep(spark, large_data),
        "subject_id",
        "sleep_start",
        "sleep_end",
        "hours",
    )
    assert len({hours for *_, hours in inferred}) > len(inferred) / 2 > 500
    for subject_id, start, end, _ in inferred:
        assert not (
            (walks_by_subject[subject_id].start_time < end)
            & (walks_by_subject[subject_id].end_time > start)
        ).any()


def test_inferred_sleep_does_not_overlap_recorded_sleep(spark, small_data):
    points_df = Dataset(spark, small_data).points()
    pairs = to_pandas(detect_unrecorded_sleep(points_df)).merge(
        to_pandas(nights(points_df)), on="subject_id"
    )
    assert (
        len(pairs)
        and (
            (pairs.sleep_end <= pairs.night_start)
            | (pairs.night_end <= pairs.sleep_start)
        ).all()
    )


def test_anomaly_scores_use_per_subject_baseline(spark):
    def make_day_rows(subject_id, day_offset, steps, sleep_hours, bpm):
        start = JANUARY + day_offset * DAY
        extracted_at = JANUARY + 40 * DAY
        yield subject_id, "steps", extracted_at, start + 12 * HOUR, None, steps
        yield subject_id, "sleep", extracted_at, start, start + sleep_hours * HOUR, 2
        yield from (
            (subject_id, "heart_rate", extracted_at, start + hour * HOUR, None, bpm)
            for hour in range(24)
        )

    rng = np.random.default_rng(3)
    baselines = {1: (12000, 7, 50), 2: (3000, 10, 70)}
    daily_values = {
        (subject_id, n): rng.normal(baselines[subject_id], (800, 0.4, 1.5)).tolist()
        for subject_id in baselines
        for n in range(30)
    }
    daily_values[1, 10], daily_values[2, 20], daily_values[2, 21] = (
        baselines[2],
        (3000, 10, 95),
        (None, 10, None),
    )
    scored_df = score_daily_anomalies(
        make_raw_points_df(
            spark,
            [
                row
                for key, values in daily_values.items()
                for row in make_day_rows(*key, *values)
            ],
        )
    )
    assert scored_df.where("score IS NOT NULL").count() == 60
    assert collect_sorted_rows(scored_df.where("score > 4"), "subject_id", "date") == [
        (1, "2026-01-11"),
        (2, "2026-01-21"),
    ]
    assert collect_sorted_rows(
        scored_df.where("score > 4 AND subject_id = 2"), "main_factor", "is_unusual"
    ) == [("resting_bpm", True)]


def test_anomaly_scoring_keeps_all_days_and_flags_short_sleep_and_high_waking_heart_rate(
    spark,
):
    rows = [
        (2, "calories", CUTOFF, "2000-01-01", None, 5),
        (2, "steps", CUTOFF, "2000-01-02", None, 5),
    ]
    first_day = to_instant("2020-01-01")
    for day_offset in range(20):
        start = first_day + day_offset * DAY
        sleep_hours, waking_bpm = {3: (2, 70), 6: (None, 70), 9: (None, 110)}.get(
            day_offset, (7, 70)
        )
        rows += [
            (1, "heart_rate", CUTOFF, start + hour * HOUR, None, waking_bpm)
            for hour in range(8, 24)
        ]
        rows += [(1, "steps", CUTOFF, start + 12 * HOUR, None, 8000)]
        rows += (
            [(1, "sleep", CUTOFF, start, start + sleep_hours * HOUR, 2)]
            if sleep_hours
            else []
        )
    rows += [(1, "sleep", CUTOFF, "2020-01-07 14:10", "2020-01-07 14:40", 2)]
    scored_df = score_daily_anomalies(make_raw_points_df(spark, rows))
    assert scored_df.count() == 22
    assert collect_sorted_rows(
        scored_df.where("is_unusual"), "date", "main_factor"
    ) == [("2020-01-04", "sleep_hours"), ("2020-01-10", "waking_bpm")]
    assert collect_sorted_rows(
        scored_df.where("score IS NULL"), "unscored_because"
    ) == [("no_other_day",), ("no_usable_figure",)]


def test_simulated_illness_is_flagged_with_few_false_positives(spark, large_data):
    points_df = Dataset(spark, large_data).points()
    illness_window = RunWindow.between("2026-03-11", "2026-03-12")
    illness_value = F.when(points_df.data_type == "steps", 0.4 * points_df.value).when(
        is_valid_heart_rate(), points_df.value + 10
    )
    perturbed_df = points_df.withColumn(
        "value",
        F.coalesce(
            F.when(illness_window.holds(points_df.start_time), illness_value), "value"
        ),
    )
    scores = to_pandas(score_daily_anomalies(perturbed_df))
    is_ill = scores.date == illness_window.start.date()
    assert (
        scores[is_ill]
        .dropna(subset=["steps", "sleep_hours", "resting_bpm"])
        .is_unusual.mean()
        >= 0.9
    )
    assert scores[~is_ill].is_unusual.mean() <= 0.05


def test_anomaly_scores_are_finite_for_edge_case_data(spark, odd_data):
    rows = collect_sorted_rows(queries.unusual_health_days(spark, odd_data))
    assert (
        rows
        and np.isfinite(
            [value for row in rows for value in row if isinstance(value, float)]
        ).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.robust_resting_trend,
        queries.step_level_changes,
        queries.activity_day_clusters,
        queries.forecast_daily_steps,
        queries.predict_step_goal,
        queries.classify_sleep_stages,
        queries.infer_unrecorded_sleep,
        queries.unusual_health_days,
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, query):
    assert collect_sorted_rows(query(spark, no_data)) == []


def test_new_subject_gets_default_goal_probability_without_training_data(spark):
    raw_df = make_raw_points_df(spark, [(1, "steps", CUTOFF, CUTOFF, CUTOFF, 100)])
    assert collect_sorted_rows(
        predict_goal_probability(raw_df, queries.TRAINING_CUTOFF), "probability"
    ) == [(0.5,)]
