"""Tests for response decoding, extraction and file formats. All malformed bodies and files are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from pulselake import schemas
from pulselake.diagnostics.feeds import diagnose_metric, get_latest_points
from pulselake.diagnostics.lineage import trace_point_lineage
from pulselake.periods import RunWindow
from pulselake.sources.archive import read_archive, write_archive
from pulselake.sources.extraction import CallPolicy, extract
from pulselake.sources.feeds import MAX_FEEDS, Feed, collect_feeds
from pulselake.sources.landing import LandingZone
from pulselake.sources.requests import plan_requests
from pulselake.sources.responses import (
    filter_accepted,
    decode_responses,
    filter_rejected,
)
from pulselake.sources.seeds import read_seed, write_seed
from tests.comparing import assert_same_rows
from tests.rows import (
    FEEDS,
    make_response_body,
    make_raw_points_df,
    make_responses_df,
    collect_sorted_rows,
    make_input_df,
)

POINT = {
    "startTimeNanos": "1704067200123456789",
    "endTimeNanos": "1704070800000000000",
    "value": [{"intVal": 4000}],
}


def decode(spark, *points, source_id="feed:steps"):
    return decode_responses(
        make_responses_df(spark, [json.dumps({"point": points})], source_id), FEEDS
    )


def make_run_requests_df(spark, *windows):
    rows = [
        (i, i, "2024-01-16", *window, ["steps"], None)
        for i, window in enumerate(windows)
    ]
    return make_input_df(spark, "run_requests", rows)


def test_nanoseconds_are_truncated_to_microseconds(spark):
    assert collect_sorted_rows(
        filter_accepted(decode(spark, POINT)),
        "data_type",
        "start_time",
        "end_time",
        "value",
    ) == [("steps", "2024-01-01 00:00:00.123456", "2024-01-01 01:00:00", 4000)]


@pytest.mark.parametrize(
    "source_id, expected", [("feed:steps", [0, 7, 0]), ("feed:pulse", [0, 0, 61.5])]
)
def test_value_uses_feed_field_of_first_element_or_defaults_to_zero(
    spark, source_id, expected
):
    value_lists = [[{}], [{"intVal": 7}, {"intVal": 9, "fpVal": 9}], [{"fpVal": 61.5}]]
    decoded_df = decode(
        spark,
        *(POINT | {"value": values} for values in value_lists),
        source_id=source_id,
    )
    assert collect_sorted_rows(
        filter_accepted(decoded_df), "point_index", "value"
    ) == list(enumerate(expected))


def test_invalid_points_are_rejected_with_content_and_valid_points_are_kept(spark):
    invalid_points = [
        {"value": []},
        POINT | {"endTimeNanos": str(2**63)},
        POINT | {"value": []},
    ]
    decoded_df = decode(spark, *invalid_points, POINT)
    assert collect_sorted_rows(filter_accepted(decoded_df), "point_index") == [(3,)]
    rejected_rows = collect_sorted_rows(
        filter_rejected(decoded_df), "point_index", "reason", "content"
    )
    assert [reason for _, reason, _ in rejected_rows] == [
        "bad_start",
        "bad_end",
        "no_value",
    ]
    assert [json.loads(content) for *_, content in rejected_rows] == invalid_points


def test_body_truncated_at_any_offset_is_fully_rejected(spark):
    valid_body = make_response_body(("2024-01-01", 1), ("2024-01-02", 2))
    truncated_bodies = [valid_body[:length] for length in range(len(valid_body))]
    decoded_df = decode_responses(make_responses_df(spark, truncated_bodies), FEEDS)
    assert collect_sorted_rows(decoded_df, "reason", "content") == [
        ("unreadable_body", body) for body in truncated_bodies
    ]


def test_body_with_trailing_content_is_fully_rejected(spark):
    valid_body = make_response_body(("2024-01-01", 1))
    suffixes = (
        ",",
        ',"more":1',
        f",{valid_body}",
        valid_body,
        "]",
        "]}",
        "}",
        '],"x":[1',
        ',0],"x":[1',
        f'],"payload":[{valid_body}',
    )
    decoded_df = decode_responses(
        make_responses_df(spark, [valid_body + suffix for suffix in suffixes]), FEEDS
    )
    assert collect_sorted_rows(decoded_df, "reason") == [("unreadable_body",)] * len(
        suffixes
    )


def test_integer_beyond_64_bits_is_loaded_without_affecting_other_points(spark):
    decoded_df = decode(
        spark,
        *(POINT | {"value": [{"intVal": value}]} for value in (2**63, 7, -(10**50))),
    )
    assert collect_sorted_rows(filter_accepted(decoded_df), "point_index", "value") == [
        (0, 2.0**63),
        (1, 7),
        (2, -1e50),
    ]


def test_nothing_is_decoded_without_feeds(spark):
    assert decode_responses(
        make_responses_df(spark, [make_response_body(("2024-01-01", 1))]), []
    ).isEmpty()


def test_inspected_points_are_valid_json(spark):
    responses_df = make_responses_df(spark, [json.dumps({"point": [POINT]})])
    window = RunWindow.trailing("2024-01-02", 14)
    catalogs_df = make_input_df(spark, "source_catalogs", [])
    assert json.loads(get_latest_points(responses_df).first().point_json) == POINT
    assert (
        json.loads(
            diagnose_metric(catalogs_df, responses_df, FEEDS, "steps", window)
            .first()
            .latest_point
        )
        == POINT
    )


def test_diagnose_metric_includes_accounts_seen_only_in_other_feeds(spark):
    window = RunWindow.trailing("2024-01-02", 14)
    catalogs_df = make_input_df(spark, "source_catalogs", [])
    step_responses_df = make_responses_df(
        spark, [json.dumps({"point": [POINT]})], "feed:steps"
    )
    assert collect_sorted_rows(
        diagnose_metric(catalogs_df, step_responses_df, FEEDS, "heart_rate", window)
    ) == [(1, 0, "no_response", 0, None, None)]


def test_landing_preserves_bodies_and_timestamps(spark):
    responses_df = make_responses_df(
        spark, [None, "", "null", '{\n"a": "é\\n"}\r\n', " \x00"]
    )
    assert_same_rows(LandingZone.scratch(spark).land(responses_df).read(), responses_df)


def test_corrupt_landing_file_fails_the_load(spark, tmp_path):
    (tmp_path / "answers.json").write_text('{"response_id": 1, "subj')
    with pytest.raises(Exception, match="answers.json"):
        LandingZone(spark, str(tmp_path)).read().collect()


def test_feed_settings_are_validated(spark):
    with pytest.raises(ValueError, match="value_field"):
        Feed("feed:steps", "steps", "stringVal")
    too_many_feeds_df = make_input_df(
        spark,
        "metric_feeds",
        [(str(i), "steps", "intVal") for i in range(MAX_FEEDS + 1)],
    )
    with pytest.raises(ValueError, match="more than"):
        collect_feeds(too_many_feeds_df)


def test_widest_valid_request_fits_in_nanosecond_range(spark):
    requests_df = make_run_requests_df(
        spark,
        ("1970-01-01", "2261-12-31"),
        ("2023-02-29", "2023-03-01"),
        ("２０２４-01-01", None),
    )
    assert collect_sorted_rows(
        plan_requests(requests_df, FEEDS), "request_id", "status", "range_id"
    ) == [
        (0, "ok", "0-9214560000000000000"),
        (1, "bad_date", None),
        (2, "bad_date", None),
    ]


def test_network_failure_is_retried_and_landed_as_error_after_max_attempts(spark):
    failures_left = {0: 0, 1: 2, 2: 3}

    def fetch(subject_id, source_id, range_id):
        failures_left[subject_id] -= 1
        if failures_left[subject_id] >= 0:
            raise TimeoutError
        return json.dumps({"asked": [source_id, range_id]})

    landing = LandingZone.scratch(spark)
    valid_window = ("1970-01-01", "1970-01-02")
    requests_df = make_run_requests_df(
        spark, valid_window, valid_window, valid_window, valid_window[::-1]
    )
    extract(requests_df, FEEDS, fetch, landing, CallPolicy(attempts=3, pause_seconds=0))
    success_body = {"asked": ["feed:steps", "0-86400000000000"]}
    error_body = {"error": {"code": 0, "message": "TimeoutError"}}
    assert [
        json.loads(body)
        for _, body in collect_sorted_rows(landing.read(), "subject_id", "body")
    ] == [success_body, success_body, error_body]


def test_long_window_is_fetched_in_contiguous_chunks(spark):
    landing = LandingZone.scratch(spark)
    nanos_per_day = 86_400 * 10**9
    requests_df = make_run_requests_df(
        spark, ("1970-01-01", "1970-01-08"), ("2261-12-28", "2261-12-31")
    )
    extract(
        requests_df, FEEDS, lambda *args: "{}", landing, CallPolicy(days_per_call=3)
    )
    expected_ranges = [(0, 3), (3, 6), (6, 7), (106647, 106650)]
    assert collect_sorted_rows(landing.read(), "range_id") == [
        (f"{start * nanos_per_day}-{end * nanos_per_day}",)
        for start, end in expected_ranges
    ]
    assert len(set(collect_sorted_rows(landing.read(), "response_id"))) == len(
        expected_ranges
    )


def test_retried_task_lands_responses_exactly_once(spark):
    def fetch(subject_id, source_id, range_id):
        if TaskContext.get().attemptNumber() == 0 and subject_id == 150:
            raise RuntimeError("the task is lost")
        return "{}"

    landing = LandingZone.scratch(spark)
    requests_df = make_run_requests_df(spark, *[("2024-01-01", "2024-01-02")] * 200)
    extract(requests_df, FEEDS, fetch, landing, CallPolicy(connections=1))
    assert collect_sorted_rows(landing.read(), "subject_id") == [
        (i,) for i in range(200)
    ]


def test_seed_round_trips_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        " a\nb ",
        "a\r\nb",
        "\r",
        "null",
        "\\N",
        "#x",
        "手",
        "\t",
    ]
    models_df = make_input_df(
        spark,
        "device_models",
        [(text, text, "x", text) for text in texts] + [(None,) * 4],
    )
    write_seed(models_df, f"{tmp_path}/seed")
    assert_same_rows(
        read_seed(spark, f"{tmp_path}/seed", schemas.DEVICE_MODELS), models_df
    )


def test_read_seed_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        b"source_id,data_type,value_field\r\nfeed:steps,steps,intVal\r\n"
    )
    assert (
        collect_feeds(read_seed(spark, f"{tmp_path}/seed.csv", schemas.METRIC_FEEDS))
        == FEEDS[:1]
    )


def test_read_seed_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "seed.csv").write_text(
        "data_type,source_id,value_field\nsteps,feed:steps,intVal\n"
    )
    with pytest.raises(Exception, match="seed.csv"):
        read_seed(spark, f"{tmp_path}/seed.csv", schemas.METRIC_FEEDS).collect()


def test_read_archive_prunes_partitions_by_metric_and_month(spark, tmp_path):
    start_times = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-20",
        "2024-03-31 23:59:59",
        "2024-04-01",
        None,
    ]
    metrics = ["steps", "Steps", "a/b*[c]{d}%"]
    raw_df = make_raw_points_df(
        spark,
        [(1, name, "2024-05-01", ts, ts, 1) for name in metrics for ts in start_times],
    )
    write_archive(raw_df, f"{tmp_path}/a")
    for metric in ("steps", "a/b*[c]{d}%"):
        archive_df = read_archive(
            spark,
            f"{tmp_path}/a",
            [metric, "sleep"],
            RunWindow.between("2024-01-15", "2024-04-01"),
        )
        assert collect_sorted_rows(archive_df, "data_type", "file_month") == [
            (metric, "2024-01"),
            (metric, "2024-03"),
        ]
        assert len({Path(file).parent for file in archive_df.inputFiles()}) == 2


@pytest.mark.parametrize("connections", [None, 4])
def test_task_count_scales_with_calls_and_connections_limit_concurrency(
    spark, connections
):
    def get_task_id(subject_id, source_id, range_id):
        return f"{TaskContext.get().stageId()} {TaskContext.get().partitionId()}"

    landing = LandingZone.scratch(spark)
    requests_df = make_run_requests_df(spark, *[("2024-01-01", "2024-01-02")] * 600)
    extract(
        requests_df,
        FEEDS,
        get_task_id,
        landing,
        CallPolicy(connections, calls_per_task=50),
    )
    task_ids = [body for (body,) in collect_sorted_rows(landing.read(), "body")]
    assert len(task_ids) == 600 and len(set(task_ids)) >= 12
    assert (
        connections is None
        or max(Counter(task_id.split()[0] for task_id in set(task_ids)).values())
        == connections
    )


def test_point_lineage_preserves_all_source_fields(spark):
    source_point = POINT | {
        "zone": 'Z\u00fc"rich',
        "Extra": {"deep": [1.5, 2**70]},
        "value": [{"intVal": 4000, "mapVal": []}],
    }
    bodies = [
        json.dumps({"point": [POINT]}),
        json.dumps({"point": [{}, source_point]}, indent=1),
    ]
    (lineage,) = trace_point_lineage(make_responses_df(spark, bodies), FEEDS).collect()
    assert (
        lineage.response_id,
        lineage.point_index,
        lineage.deliveries,
        lineage.extra_keys,
    ) == (1, 1, 2, "Extra,zone")
    assert json.loads(lineage.point_json) == source_point
