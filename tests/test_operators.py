"""Compare distributed operators with brute force on random data. Results must be independent of partitioning."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulselake.diagnostics.versions import compute_restatements
from pulselake.functions.times import DAY, MINUTE, elapsed_micros, elapsed_minutes
from pulselake.operators import skew, slices
from pulselake.operators.components import connected_components
from pulselake.operators.ranking import (
    value_band,
    brackets_percentile,
    percentile,
    rank_bands,
    rank_values_banded,
    rank_values,
    rank_within_bands,
)
from pulselake.operators.running import with_running_aggregates
from pulselake.operators.skew import join_lookup, with_group_aggregate
from pulselake.operators.spans import match_covering_span, merge_spans, resolve_overlaps
from pulselake.operators.sweep import sweep
from tests.comparing import assert_same_rows
from tests.rows import make_raw_points_df, collect_sorted_rows

parametrize_slice_widths = pytest.mark.parametrize("width", [MINUTE, 7 * MINUTE, DAY])


@pytest.fixture
def spans():
    """Return nested, adjacent, disjoint and very long ``(subject, start, end)`` spans, in minutes from the epoch."""
    rng = Random(5)
    return [
        (subject, start, start + rng.choice([1, 1, 2, 3, 5, 8, 60 * subject + 1]))
        for subject in range(3)
        for start in rng.sample(range(-200, 200), 50)
    ]


def make_intervals_df(spark, spans):
    df = spark.createDataFrame(spans, "subject_id BIGINT, start BIGINT, end BIGINT")
    return df.withColumns(
        {
            f"{name}_time": F.timestamp_seconds(60 * F.col(name))
            for name in ("start", "end")
        }
    )


def owner(spans, subject, minute):
    return max(
        (
            start
            for span_subject, start, end in spans
            if span_subject == subject and start <= minute < end
        ),
        default=None,
    )


@parametrize_slice_widths
@pytest.mark.parametrize(
    "combine, brute, include_own", [(F.max, max, False), (F.sum, sum, True)]
)
def test_running_aggregates_match_brute_force(
    spark, spans, width, combine, brute, include_own
):
    def compute_expected(subject, current_start):
        ends = [
            end
            for span_subject, start, end in spans
            if span_subject == subject and start < current_start + include_own
        ]
        return brute(ends) if ends else None

    values = {"so_far": F.col("end")}
    result_df = with_running_aggregates(
        make_intervals_df(spark, spans),
        ["subject_id"],
        combine,
        values,
        include_own=include_own,
        width=width,
    )
    assert collect_sorted_rows(result_df, "subject_id", "start", "so_far") == [
        (subject, start, compute_expected(subject, start))
        for subject, start, _ in sorted(spans)
    ]


@parametrize_slice_widths
def test_merge_spans_matches_brute_force(spark, spans, width):
    merged = []
    for subject, start, end in sorted(spans):
        if not merged or merged[-1][0] != subject or start - merged[-1][2] > 3:
            merged.append([subject, start, end, 0])
        merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + 1
    result_df = merge_spans(
        make_intervals_df(spark, spans).withColumn("spans", F.lit(1)),
        3 * MINUTE,
        ["spans"],
        width,
    )
    minutes_df = result_df.withColumns(
        {name: F.unix_seconds(name) / 60 for name in ("start_time", "end_time")}
    )
    assert collect_sorted_rows(minutes_df) == list(map(tuple, merged))


@parametrize_slice_widths
def test_each_minute_is_assigned_only_to_latest_covering_span(spark, spans, width):
    subject_minutes = [
        (subject, minute) for subject in range(4) for minute in range(-210, 330)
    ]
    expected_matches = [
        (*key, owner(spans, *key))
        for key in subject_minutes
        if owner(spans, *key) is not None
    ]

    segments_by_span = resolve_overlaps(
        make_intervals_df(spark, spans), "start", width
    ).groupBy("subject_id", "start")
    expected_durations = Counter(
        (subject, start) for subject, _, start in expected_matches
    )
    assert {
        row[:2]: row[2]
        for row in segments_by_span.agg(F.sum(elapsed_minutes())).collect()
    } == expected_durations

    samples_df = make_intervals_df(
        spark, [(*key, key[1]) for key in subject_minutes]
    ).select("subject_id", "start_time", "end")
    matched_df = match_covering_span(
        samples_df, make_intervals_df(spark, spans), "start", width
    )
    assert (
        collect_sorted_rows(matched_df, "subject_id", "end", "start")
        == expected_matches
    )


def test_splitting_skewed_slices_preserves_results(spark, spans, monkeypatch):
    def compute_results():
        df = make_intervals_df(spark, spans)
        durations_df = (
            resolve_overlaps(df, "start", DAY)
            .groupBy("subject_id", "start")
            .agg(F.sum(elapsed_micros()))
        )
        return collect_sorted_rows(
            with_running_aggregates(
                df, ["subject_id"], F.sum, {"so_far": F.col("end")}, width=DAY
            )
        ), collect_sorted_rows(durations_df)

    expected = compute_results()
    monkeypatch.setattr(slices, "_LIGHT_ROWS", 1)
    assert (
        slices.assign_time_slices(make_intervals_df(spark, spans), ["subject_id"], DAY)[
            1
        ].count()
        > 30
    )
    assert compute_results() == expected


def test_match_covering_span_handles_mixed_slice_widths(spark, spans, monkeypatch):
    monkeypatch.setattr(slices, "_LIGHT_ROWS", 1)
    subject_minutes = [
        (subject, minute)
        for subject in range(3)
        for minute in range(-210, 330, 1 if subject == 2 else 40)
    ]
    expected_matches = [
        (*key, owner(spans, *key))
        for key in subject_minutes
        if owner(spans, *key) is not None
    ]
    samples_df = make_intervals_df(
        spark, [(*key, key[1]) for key in subject_minutes]
    ).select("subject_id", "start_time", "end")
    matched_df = match_covering_span(
        samples_df, make_intervals_df(spark, spans), "start", 100 * MINUTE
    )
    assert (
        collect_sorted_rows(matched_df, "subject_id", "end", "start")
        == expected_matches
    )


def test_resolve_overlaps_handles_deeply_nested_spans_across_batches(spark):
    depth = 25_000
    nested_df = spark.range(depth).select(
        F.lit(1).alias("subject_id"),
        F.timestamp_micros("id").alias("start_time"),
        F.timestamp_micros(2 * depth - F.col("id")).alias("end_time"),
        "id",
    )
    total_micros = F.sum(F.unix_micros("end_time") - F.unix_micros("start_time")).alias(
        "micros"
    )
    assert collect_sorted_rows(
        resolve_overlaps(nested_df, "id")
        .groupBy("id")
        .agg(total_micros)
        .groupBy("micros")
        .count()
    ) == [(2, depth)]


def test_slicing_is_bounded_for_open_ended_span(spark):
    open_ended_df = make_raw_points_df(
        spark, [(1, "sleep", "2024-01-01", "2099-12-31", "9999-12-31", 4)]
    )
    assert collect_sorted_rows(
        resolve_overlaps(open_ended_df, "value", DAY), "start_time", "end_time"
    ) == [
        ("2099-12-31 00:00:00", "2100-01-01 00:00:00"),
        ("2100-01-01 00:00:00", "9999-12-31 00:00:00"),
    ]
    sample_df = make_raw_points_df(
        spark, [(1, "heart_rate", "2024-01-01", "2500-01-01", None, None)]
    ).drop("value")
    assert collect_sorted_rows(
        match_covering_span(sample_df, open_ended_df, "value"), "value"
    ) == [(4,)]


def test_very_long_span_is_split_only_at_slices_where_spans_start(spark):
    rows = [(1, "sleep", "2026-01-01", "2000-01-01", "9999-12-31", 4)]
    rows += [(1, "sleep", "2026-01-01", "2026-01-01 01:00", "2026-01-01 02:00", 5)]
    segments = collect_sorted_rows(
        resolve_overlaps(make_raw_points_df(spark, rows), "value"),
        "start_time",
        "end_time",
        "value",
    )
    assert (
        len(segments) == 6
        and ("2026-01-01 01:00:00", "2026-01-01 02:00:00", 5) in segments
    )
    assert [start for start, *_ in segments[1:]] == [end for _, end, _ in segments[:-1]]


@given(st.dictionaries(st.integers(0, 30), st.integers(1, 30)))
def test_sweep_emits_each_covered_instant_once_in_order(lengths):
    spans = [(0, start, start + length) for start, length in sorted(lengths.items())]
    segments = zip(*sweep(*np.array(spans, int).reshape(-1, 3).T))
    instants = [
        (instant, spans[span_index][1])
        for span_index, start, end in segments
        for instant in range(start, end)
    ]
    covering_starts = [(instant, owner(spans, 0, instant)) for instant in range(60)]
    assert instants == [
        (instant, start) for instant, start in covering_starts if start is not None
    ]


@pytest.mark.parametrize("band_width", [0.1, 7, 1e9])
def test_percentiles_and_ranks_are_exact_for_any_band_width(spark, band_width):
    rng, sizes = Random(2), (1, 2, 11, 21, 300)
    groups = {
        size: [rng.choice([0.0, rng.uniform(-50, 50)]) for _ in range(size)]
        for size in sizes
    }
    df = spark.createDataFrame(
        [(size, x) for size, values in groups.items() for x in values],
        "size INT, x DOUBLE",
    )
    banded_df = df.withColumn("band", F.floor(F.col("x") / band_width))
    bands_df = rank_bands(banded_df, ["size"])
    assert_same_rows(
        rank_within_bands(banded_df, bands_df, ["size"], "x"),
        rank_values(df, ["size"], "x"),
    )
    assert_same_rows(
        rank_values_banded(df, ["size"], "x"), rank_values(df, ["size"], "x")
    )
    for fraction in (0.1, 0.95):
        candidates_df = rank_within_bands(
            banded_df, bands_df.filter(brackets_percentile(fraction)), ["size"], "x"
        )
        actual = dict(
            collect_sorted_rows(
                candidates_df.groupBy("size").agg(percentile("x", fraction).alias("x"))
            )
        )
        assert actual == pytest.approx(
            {size: np.quantile(values, fraction) for size, values in groups.items()}
        )


def test_value_bands_are_monotonic_and_bounded_for_extreme_values(spark):
    magnitudes = [0.0, 5e-324, 1e-9, *np.geomspace(1e-3, 1e308, 2000).tolist()]
    values_df = spark.createDataFrame(
        [(sign * magnitude,) for magnitude in magnitudes for sign in (-1, 1)],
        "x DOUBLE",
    )
    bands = [
        band
        for _, band in collect_sorted_rows(
            values_df.withColumn("band", value_band(F.col("x")))
        )
    ]
    assert bands == sorted(bands) and bands[-1] - bands[0] < 1_500_000


def test_join_lookup_matches_left_join_with_and_without_broadcast(
    spark, capsys, monkeypatch
):
    df = spark.range(500).withColumn(
        "key", F.when(F.col("id") < 400, 1).when(F.col("id") < 490, F.col("id"))
    )
    lookup_df = spark.range(450).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    for limit, join_strategy in ((10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit)
        joined_df = join_lookup(df, lookup_df, "key")
        joined_df.explain()
        assert join_strategy in capsys.readouterr().out
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_salted_group_aggregate_matches_window_aggregate(spark):
    df = spark.range(9000).withColumn(
        "key", F.least(F.floor(F.col("id") / 3), F.lit(1000))
    )
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_aggregate(df, "key", "id", "total", F.sum, F.col("id")), expected_df
    )


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_on_chain_star_and_random_graphs(spark, seed):
    rng = Random(seed)
    chain = rng.sample(range(-100, 100), 200) if seed else list(range(-100, 100))
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(300, 400)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "one BIGINT, other BIGINT")
            )
        )
        == expected
    )


def test_running_total_keeps_precision_after_outlier_is_corrected(spark):
    versions = [
        ("2024-01-02", "08:00", 0.25),
        ("2024-01-03", "09:00", 1e300),
        ("2024-01-04", "09:00", 1e11 + 0.1),
    ]
    versions.append(("2024-01-05", "09:00", 0.5))
    raw_df = make_raw_points_df(
        spark,
        [
            (1, "steps", extracted_at, f"2024-01-01 {start}", None, value)
            for extracted_at, start, value in versions
        ],
    )
    totals = [
        total
        for _, total in collect_sorted_rows(
            compute_restatements(raw_df), "extracted_at", "metric_value"
        )
    ]
    assert totals == [0.25, 1e300, 1e11 + 0.35, 0.75]
