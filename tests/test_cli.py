import json
import re
import shlex
import shutil
from datetime import date
from pathlib import Path

import pytest

from pulselake import cli
from pulselake.catalog import parse_query_settings, discover_queries
from pulselake.cli import commands
from pulselake.periods import RunWindow, to_instant
from pulselake.plans.publish import CHECKED_DAILY
from pulselake.plans.requested import REQUESTED_STAGING
from pulselake.streaming.insights import NIGHTS
from pulselake.warehouse.layout import DAILY, RAW, Warehouse
from tests.rows import (
    TWO_WEEK_RAW_ROWS,
    make_response_body,
    make_raw_points_df,
    collect_sorted_rows,
    make_input_df,
)


def offline_fetch(subject_id, source_id, range_id):
    return make_response_body(
        ("2024-01-01 08:00", 10), ("2024-01-02 08:00", 20), ("2024-01-05 08:00", -1)
    )


def offline_catalog(subject_id):
    heart_rate_feed = {
        "dataStreamId": "raw:band",
        "dataType": {"name": "x.heart_rate.bpm"},
    }
    return json.dumps({"dataSource": [heart_rate_feed] if subject_id == 7 else []})


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(commands, "build_session", lambda master: spark)
    (tmp_path / "feeds.csv").write_text(
        "source_id,data_type,value_field\nfeed:steps,steps,intVal\n"
    )
    return lambda line: cli.main(shlex.split(line.replace("@", f"{tmp_path}/")))


@pytest.fixture
def lake(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def filled_lake(spark, tmp_path, run, lake):
    make_raw_points_df(spark, TWO_WEEK_RAW_ROWS).write.parquet(f"{tmp_path}/raw")
    assert run("bootstrap --warehouse @lake --raw @raw") == 0
    return lake


@pytest.fixture
def service(spark, tmp_path):
    """Return CLI options that fetch two accounts from the stub service."""
    accounts = [(subject_id, None, None, "2024-01-01") for subject_id in (7, 8)]
    make_input_df(spark, "subjects", accounts).write.parquet(f"{tmp_path}/subjects")
    return (
        "--fetch tests.test_cli:offline_fetch --subjects @subjects --feeds @feeds.csv"
    )


def test_source_diagnostic_uses_fetched_data(spark, tmp_path, run, service):
    assert run(f"daily --warehouse @lake {service}") == 0
    assert (
        run(
            "catalogs --warehouse @lake --subjects @subjects --list-sources tests.test_cli:offline_catalog"
        )
        == 0
    )
    shutil.copy(tmp_path / "feeds.csv", tmp_path / "lake" / "metric_feeds.csv")
    assert run("query source_diagnostic --data @lake --output @diagnosis") == 0
    actual = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/diagnosis"),
        "subject_id",
        "heart_rate_feeds",
        "status",
    )
    assert actual == [(7, 1, "no_response"), (8, 0, "no_response")]


def test_sweep_fetches_loads_and_reports_all_accounts(tmp_path, run, lake, service):
    for run_count in (1, 2):
        assert (
            run(
                f"sweep --warehouse @lake --as-of 2024-01-04 {service} --days-per-call 2"
            )
            == 0
        )
        assert collect_sorted_rows(
            lake[DAILY].read(), "subject_id", "metric_value"
        ) == [(7, 10), (7, 20), (8, 10), (8, 20)]
        assert len(list((tmp_path / "lake" / "responses").iterdir())) == run_count


def test_end_to_end_from_requests_to_validated_reports(
    spark, tmp_path, run, lake, capsys
):
    request = (1, 7, "2024-01-06", "2024-01-01", "2024-01-06", None, None)
    make_input_df(spark, "run_requests", [request]).write.parquet(
        f"{tmp_path}/requests"
    )
    source_args = "--landing @landing --feeds @feeds.csv"
    assert (
        run(
            f"extract {source_args} --requests @requests --fetch tests.test_cli:offline_fetch"
        )
        == 0
    )

    for line, expected_steps in (
        (f"daily {source_args} --run-date 2024-01-03", [20]),
        ("sweep --as-of 2024-01-04", [10, 20]),
        ("refresh --start-date 2024-01-01 --end-date 2024-01-02 --full-refresh", [10]),
        (f"stream {source_args}", [-1, 10, 20]),
    ):
        assert run(f"{line} --warehouse @lake") == 0
        assert [
            value
            for (value,) in collect_sorted_rows(lake[DAILY].read(), "metric_value")
        ] == expected_steps

    assert run("check --warehouse @lake --end-date 2024-01-05") == 0
    assert run("check --warehouse @lake") == 1
    assert "staging.value non_negative: 1" in capsys.readouterr().err


def test_end_to_end_from_existing_raw_data_to_queries(spark, tmp_path, run, lake):
    make_raw_points_df(spark, TWO_WEEK_RAW_ROWS[:1]).write.parquet(f"{tmp_path}/raw")
    assert run("bootstrap --warehouse @lake --raw @raw") == 0
    lake[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS[1:]))
    assert run("changed --warehouse @lake") == 0

    assert run("query step_goal_progress --data @lake --output @goal") == 0
    first_row, *later_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/goal"))
    assert first_row == (1, "2024-01-01", 10000, 1, True) and [
        row[2] for row in later_rows
    ] == [300, 700, 999]

    (tmp_path / "count.sql").write_text(
        "SELECT count(*) AS points FROM raw WHERE start_time >= :start_datetime"
    )
    assert (
        run(
            "sql @count.sql --warehouse @lake --start-date 2024-01-08 --end-date 2025-01-01 --output @count"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/count")) == [(2,)]

    assert run("follow nights --warehouse @lake") == 0
    assert collect_sorted_rows(lake[NIGHTS].read(), "segments") == [(7,)]


def test_custom_checks_determine_exit_code(tmp_path, run, filled_lake, capsys):
    (tmp_path / "checks.toml").write_text("""
        [one_account]
        sql = "SELECT count(DISTINCT subject_id) FROM weekly"
        expected = 1

        [no_lost_pulses]
        sql = "SELECT count_if(data_type = 'heart_rate' AND value = 0) FROM staging"
        """)
    assert (
        run("check --warehouse @lake --custom @checks.toml --end-date 2024-01-03") == 0
    )
    assert run("check --warehouse @lake --custom @checks.toml") == 1
    assert "failed checks: no_lost_pulses: 1" in capsys.readouterr().err


def test_failed_blocking_check_aborts_refresh(tmp_path, run, filled_lake):
    (tmp_path / "checks.toml").write_text(
        '[few_points]\nsql = "SELECT count(*) FROM staging"\nblocking = true'
    )
    assert (
        run("daily --warehouse @lake --run-date 2024-01-02 --custom @checks.toml") == 1
    )


def test_report_compact_and_erase_commands(spark, tmp_path, run, filled_lake):
    (tmp_path / "days.sql").write_text("SELECT date, points FROM daily")
    assert (
        run(
            "report days @days.sql --key date --warehouse @lake --start-date 2024-01-08 --end-date 2024-01-10"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{filled_lake.root}/user_reports/days")
    ) == [(1, "2024-01-08")]
    assert run("compact --warehouse @lake --horizon 2024-02-01") == 0
    assert filled_lake[RAW].read().count() == len(TWO_WEEK_RAW_ROWS) - 1
    assert run("erase --warehouse @lake --accounts @raw") == 0
    assert filled_lake[RAW].read().isEmpty() and filled_lake[DAILY].read().isEmpty()


def test_gaps_refetches_missing_days(run, filled_lake):
    source_args = "--fetch tests.test_cli:offline_fetch --feeds @feeds.csv"
    assert (
        run(
            f"gaps --warehouse @lake {source_args} --start-date 2024-01-01 --end-date 2024-01-03"
        )
        == 0
    )
    assert (1, "2024-01-02", "steps", 20, 1) in collect_sorted_rows(
        filled_lake[DAILY].read()
    )


def test_query_accepts_command_line_settings(spark, tmp_path, run, filled_lake):
    assert (
        run(
            "query last_month_overview --data @lake --set as_of=2024-01-02 --output @overview"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/overview")) == [
        (1, "2024-01-01", 10000, 1.5, 70)
    ]


@pytest.mark.parametrize(
    "query, name, text, value",
    [
        ("step_goal_progress", "goal", "8000", 8000),
        ("resting_heart_rate_alerts", "margin", "2.5", 2.5),
        ("backfill_full_refresh", "full_refresh", "false", False),
        ("forecast_daily_steps", "cutoff", "2024-01-08", date(2024, 1, 8)),
        ("late_data_sweep", "as_of", "2024-01-08", to_instant("2024-01-08")),
        (
            "daily_report",
            "window",
            "2024-01-08/..",
            RunWindow.between("2024-01-08", None),
        ),
        ("load_monthly_files", "metrics", "steps,sleep", ["steps", "sleep"]),
        ("activity_day_clusters", "shapes_path", "shapes", "shapes"),
    ],
)
def test_setting_is_parsed_as_declared_type(query, name, text, value):
    assert parse_query_settings(discover_queries()[query], {name: text}) == {
        name: value
    }


def test_archived_window_restores_to_another_warehouse(
    spark, tmp_path, run, filled_lake
):
    window_args = "--archive @archive --start-date 2024-01-07 --end-date"
    assert run(f"archive --warehouse @lake {window_args} 2024-02-01") == 0
    assert run(f"restore --warehouse @other {window_args} 2024-01-15") == 0
    assert collect_sorted_rows(
        Warehouse(spark, f"{tmp_path}/other")[DAILY].read(), "metric_value"
    ) == [(300,), (700,)]


def test_publish_and_requested_commands_write_separate_tables(
    spark, tmp_path, run, filled_lake
):
    assert (
        run("publish --warehouse @lake --start-date 2024-01-08 --end-date 2024-01-09")
        == 0
    )
    assert collect_sorted_rows(filled_lake[CHECKED_DAILY].read()) == [
        (1, "2024-01-08", "steps", 700, 1, 0)
    ]

    request = (1, 1, "2024-01-20", "2024-01-15", "2024-01-16", None, None)
    make_input_df(spark, "run_requests", [request]).write.parquet(
        f"{tmp_path}/requests"
    )
    assert (
        run("requested --warehouse @lake --requests @requests --feeds @feeds.csv") == 0
    )
    assert collect_sorted_rows(filled_lake[REQUESTED_STAGING].read(), "value") == [
        (999,)
    ]


def test_published_view_is_visible_to_other_sessions(spark, run, filled_lake):
    assert run("view --warehouse @lake --name default.shared_points") == 0
    assert spark.newSession().table("shared_points").count() == 16


@pytest.mark.parametrize(
    "setting", ["goal", "goal=many", "target=1", "data_dir=elsewhere"]
)
def test_rejects_invalid_setting(run, setting):
    with pytest.raises(SystemExit, match="2"):
        run(f"query step_goal_progress --data @lake --set {setting}")


@pytest.mark.parametrize(
    "line",
    [
        "refresh --start-date 2024-01-02 --end-date 2024-01-02",
        "refresh --start-date yesterday --end-date 2024-01-02",
        "sweep --lookback-days 0",
        "daily --landing @landing",
        "daily --fetch tests.test_cli:offline_fetch --feeds @feeds.csv",
        "daily --fetch tests.test_cli:missing --subjects @subjects --feeds @feeds.csv",
        "check --custom @missing.toml",
        "check --custom @feeds.csv",
    ],
)
def test_rejects_invalid_arguments_before_writing(tmp_path, run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{line} --warehouse @lake")
    assert exc_info.value.code == 2 and not (tmp_path / "lake").exists()


@pytest.mark.parametrize("command", ["check", "sweep"])
def test_rejects_nonexistent_warehouse(tmp_path, run, command):
    assert (
        run(f"{command} --warehouse @mistyped") == 2
        and not (tmp_path / "mistyped").exists()
    )


def test_list_prints_description_for_every_query(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "daily_report" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_query_docs_match_docstrings():
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE))
    assert documented == {
        name: query.__doc__.replace("``", "`")
        for name, query in discover_queries().items()
    }
