from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulselake.functions.wire import parse_range
from pulselake.insights import queries as insights
from pulselake.operators.staging import staged_points
from pulselake.periods import ALL_TIME, RunWindow
from pulselake.plans.changed import refresh_changed
from pulselake.plans.publish import (
    CHECKED_DAILY,
    QUARANTINE,
    publish,
    publish_checked_daily,
)
from pulselake.plans.queries import read_all_reports
from pulselake.plans.refresh import (
    bootstrap,
    check_warehouse,
    load,
    refresh,
    refresh_reports,
)
from pulselake.plans.requested import (
    REJECTED_REQUESTS,
    REQUESTED_STAGING,
    apply_requests,
)
from pulselake.plans.runs import Run
from pulselake.plans.sync import backfill_gaps, sync
from pulselake.quality.audits import SqlCheck
from pulselake.quality.queries import quality_check_suite
from pulselake.quality.rules import ChecksFailed
from pulselake.sources.dataset import Dataset
from pulselake.warehouse.layout import (
    CHECK_RESULTS,
    DAILY,
    LAYERS,
    RAW,
    REJECTED_POINTS,
    SLEEP_STAGE_HOURS,
    STAGING,
    WEEKLY,
    Warehouse,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    FEEDS,
    TWO_WEEK_RAW_ROWS,
    make_response_body,
    make_raw_points_df,
    make_responses_df,
    collect_sorted_rows,
    make_input_df,
)

LATE_STEPS = (1, "steps", "2024-01-20", "2024-01-03 09:00", "2024-01-03 09:05", 200)
LATE_HEART_RATE = (
    1,
    "heart_rate",
    "2024-01-20",
    "2024-01-03 12:00",
    "2024-01-03 12:00",
    66,
)
INVALID_STEPS = (1, "steps", "2024-01-20", "2024-01-03 10:00", None, -5)


@pytest.fixture
def filled(spark, warehouse):
    return bootstrap(warehouse, make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))


def list_layer_files(warehouse, period):
    return {
        file for spec in LAYERS for file in warehouse[spec].read(period).inputFiles()
    }


def test_midweek_run_recomputes_full_week_and_preserves_other_weeks(spark, filled):
    later_weeks = RunWindow.between("2024-01-08", None)
    files_before = list_layer_files(filled, later_weeks)
    filled[RAW].append(make_raw_points_df(spark, [LATE_STEPS]))
    checks_df = refresh(filled, Run.daily("2024-01-04 06:30"))
    weekly_steps = collect_sorted_rows(
        filled[WEEKLY].read().filter("data_type = 'steps'"),
        "week_start",
        "metric_value",
    )
    assert weekly_steps == [
        ("2024-01-01", 10500),
        ("2024-01-08", 700),
        ("2024-01-15", 999),
    ]
    assert list_layer_files(filled, later_weeks) == files_before
    assert (
        collect_sorted_rows(checks_df, "passed")
        == collect_sorted_rows(filled[CHECK_RESULTS].read(), "passed")
        == [(True,)] * 8
    )


def test_daily_reports_prune_other_partitions_in_same_week(filled):
    # Write a corrupt file so that any scan of this partition fails.
    Path(filled[STAGING].path, "start_date=2024-01-01", "damaged.parquet").write_text(
        "not Parquet"
    )
    refresh_reports(filled, Run.daily("2024-01-03"), [DAILY, SLEEP_STAGE_HOURS])
    with pytest.raises(Exception, match="damaged.parquet"):
        refresh_reports(filled, Run.daily("2024-01-03"), [WEEKLY])


def test_incremental_refreshes_with_duplicate_input_match_full_run(spark, filled):
    incremental_warehouse = Warehouse.scratch(spark)
    incremental_warehouse[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS * 2))
    for bounds in (
        ("2024-01-02 01:31", None),
        (None, "2024-01-01 00:30"),
        ("2024-01-01 00:30", "2024-01-02 02:16"),
    ):
        refresh(incremental_warehouse, Run(RunWindow.between(*bounds)))
    assert_same_rows(incremental_warehouse[STAGING].read(), filled[STAGING].read())
    assert_same_rows(read_all_reports(incremental_warehouse), read_all_reports(filled))


def test_full_refresh_drops_rows_outside_window_but_preserves_raw_log(filled):
    refresh(
        filled, Run(RunWindow.between("2024-01-08", "2024-01-15"), full_refresh=True)
    )
    assert collect_sorted_rows(filled[STAGING].read(), "value") == [(700,)]
    assert collect_sorted_rows(read_all_reports(filled), "report", "amount") == [
        ("daily", 700),
        ("weekly", 700),
    ]
    assert filled[RAW].read().count() == len(TWO_WEEK_RAW_ROWS)


def test_full_refresh_of_one_metric_preserves_other_metrics(spark, filled):
    other_metrics = collect_sorted_rows(
        read_all_reports(filled).filter("label IS DISTINCT FROM 'steps'")
    )
    filled[RAW].append(make_raw_points_df(spark, [LATE_STEPS, LATE_HEART_RATE]))
    refresh(
        filled,
        Run(
            RunWindow.between("2024-01-03", "2024-01-04"), ["steps"], full_refresh=True
        ),
    )
    assert collect_sorted_rows(
        read_all_reports(filled).filter("label = 'steps'"), "amount"
    ) == [(200,), (200,)]
    assert (
        collect_sorted_rows(
            read_all_reports(filled).filter("label IS DISTINCT FROM 'steps'")
        )
        == other_metrics
    )


def test_bootstrap_rejects_populated_warehouse(spark, filled):
    with pytest.raises(ValueError, match="already has a raw log"):
        bootstrap(filled, make_raw_points_df(spark, [LATE_STEPS]))


def test_out_of_order_load_updates_all_reports_exactly_once(spark, filled):
    late_rows = [
        (1, "sleep", "2024-01-04", "2024-01-03 01:00", "2024-01-03 02:00", 5),
        (2, *LATE_STEPS[1:]),
    ]
    filled[RAW].append(make_raw_points_df(spark, late_rows))
    with suppress(InterruptedError), filled[RAW].pending_changes() as changes_df:
        assert collect_sorted_rows(changes_df) == [(1, "2024-01-03"), (2, "2024-01-03")]
        assert not set(changes_df.inputFiles()) & set(filled[RAW].read().inputFiles())
        raise InterruptedError
    refresh_changed(filled)
    rebuilt_warehouse = bootstrap(
        Warehouse.scratch(spark),
        make_raw_points_df(spark, TWO_WEEK_RAW_ROWS + late_rows),
    )
    assert_same_rows(read_all_reports(filled), read_all_reports(rebuilt_warehouse))
    files_before = list_layer_files(filled, ALL_TIME)
    refresh_changed(filled)
    assert list_layer_files(filled, ALL_TIME) == files_before


def test_failed_custom_check_is_recorded_and_aborts_strict_run(spark, filled):
    reports_before = collect_sorted_rows(read_all_reports(filled))
    share_check = SqlCheck("share", "SELECT count(*) / 34 FROM staging")
    filled[RAW].append(make_raw_points_df(spark, [LATE_STEPS]))
    with pytest.raises(ChecksFailed, match="share: observed 0.5"):
        refresh(filled, Run(), strict=True, checks=[share_check])
    assert collect_sorted_rows(read_all_reports(filled)) == reports_before
    failed_checks_df = filled[CHECK_RESULTS].read().filter("NOT passed")
    assert collect_sorted_rows(
        failed_checks_df, "check_name", "blocking", "detail"
    ) == [("share", True, "observed 0.5, expected 0")]


def test_failed_checks_abort_only_strict_runs(spark, filled):
    reports_before = collect_sorted_rows(read_all_reports(filled))
    filled[RAW].append(make_raw_points_df(spark, [INVALID_STEPS]))
    with pytest.raises(ChecksFailed, match="staging.value non_negative: 1"):
        refresh(filled, Run(), strict=True)
    assert collect_sorted_rows(read_all_reports(filled)) == reports_before
    assert collect_sorted_rows(
        filled[CHECK_RESULTS].read().filter("NOT passed"), "column_name"
    ) == [("end_time",), ("value",)]
    failed_checks_df = refresh(filled, Run()).filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df, "table_name", "column_name") == [
        ("daily", "metric_value"),
        ("staging", "end_time"),
        ("staging", "value"),
    ]


def test_successful_strict_run_records_each_check_once(filled):
    checks_df = refresh(filled, Run(), strict=True)
    assert (
        collect_sorted_rows(checks_df, "passed")
        == collect_sorted_rows(filled[CHECK_RESULTS].read(), "passed")
        == [(True,)] * 8
    )


def test_quality_checks_do_not_modify_tables(spark, filled):
    files_before = list_layer_files(filled, ALL_TIME)
    for checks_df in (check_warehouse(filled), quality_check_suite(spark, filled.root)):
        assert (
            collect_sorted_rows(checks_df, "passed") == [(True,)] * 8
            and set(checks_df.inputFiles()) <= files_before
        )
    assert list_layer_files(filled, ALL_TIME) == files_before


@pytest.mark.parametrize("name, raw_rows", [(None, 4), ("night/1", 2)])
@pytest.mark.parametrize("last_layer", ["raw", "staging", "reports"])
def test_load_interrupted_after_any_layer_completes_on_retry(
    spark, warehouse, last_layer, name, raw_rows
):
    def interrupt_after_layer(layer):
        if layer == last_layer:
            raise InterruptedError

    responses_df = make_responses_df(
        spark, [make_response_body(("2024-01-01", 5), ("2024-01-02", 7)), None]
    )
    with suppress(InterruptedError):
        load(
            warehouse,
            responses_df,
            FEEDS,
            Run(name=name),
            on_written=interrupt_after_layer,
        )
    assert warehouse[DAILY].read().isEmpty() == (last_layer != "reports")
    load(Warehouse(spark, warehouse.root), responses_df, FEEDS, Run(name=name))
    assert warehouse[RAW].read().count() == raw_rows
    assert collect_sorted_rows(read_all_reports(warehouse), "report", "amount") == [
        ("daily", 5),
        ("daily", 7),
        ("weekly", 12),
    ]
    assert collect_sorted_rows(warehouse[REJECTED_POINTS].read(), "reason") == [
        ("unreadable_body",)
    ]


def test_reusing_run_name_for_different_window_does_not_skip_refresh(spark, warehouse):
    warehouse[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    for bounds in (("2024-01-08", "2024-01-09"), ("2024-01-15", "2024-01-16")):
        refresh(warehouse, Run(RunWindow.between(*bounds), name="nightly"))
    assert collect_sorted_rows(warehouse[DAILY].read(), "metric_value") == [
        (700,),
        (999,),
    ]


def test_restarted_sync_does_not_refetch_responses(spark, warehouse):
    subjects_df = make_input_df(spark, "subjects", [(1, None, None, "2024-01-01")])
    body = make_response_body(("2024-01-01", -5))
    run = Run(
        RunWindow.between("2024-01-01", "2024-01-02"), ["steps"], name="first night"
    )
    with pytest.raises(ChecksFailed):
        sync(warehouse, subjects_df, FEEDS, lambda *args: body, run, strict=True)
    sync(warehouse, subjects_df, FEEDS, lambda *args: 1 / 0, run)
    assert collect_sorted_rows(warehouse[DAILY].read()) == [
        (1, "2024-01-01", "steps", -5, 1)
    ]


def test_sync_requires_bounded_window(spark, warehouse):
    with pytest.raises(ValueError, match="both bounds"):
        sync(
            warehouse,
            make_input_df(spark, "subjects", []),
            FEEDS,
            lambda *args: None,
            Run(),
        )


def test_backfill_fetches_only_missing_days_and_refreshes_only_changed_days(
    spark, filled
):
    body = make_response_body(("2024-01-04 08:00", 40))
    unchanged_window = RunWindow.between("2024-01-02", "2024-01-04")
    files_before = list_layer_files(filled, unchanged_window)
    backfill_gaps(
        filled,
        FEEDS[:1],
        lambda *args: body,
        RunWindow.between("2024-01-01", "2024-01-10"),
    )
    requested_ranges_df = (
        filled.responses.subfolder("*").read().select(*parse_range(F.col("range_id")))
    )
    assert collect_sorted_rows(requested_ranges_df.toDF("start", "end")) == [
        ("2024-01-02 00:00:00", "2024-01-07 00:00:00"),
        ("2024-01-09 00:00:00", "2024-01-10 00:00:00"),
    ]
    assert collect_sorted_rows(
        filled[DAILY].read().filter("date = '2024-01-04'"), "metric_value"
    ) == [(40,)]
    assert list_layer_files(filled, unchanged_window) == files_before


def test_backfill_is_noop_without_gaps(filled):
    files_before = list_layer_files(filled, ALL_TIME)
    backfill_gaps(
        filled,
        FEEDS,
        lambda *args: 1 / 0,
        RunWindow.between("2024-01-01", "2024-01-02"),
    )
    assert list_layer_files(filled, ALL_TIME) == files_before


def test_warehouse_dataset_reads_materialized_tables(spark, filled):
    dataset = Dataset(spark, filled.root)
    assert dataset.raw_points().count() == len(TWO_WEEK_RAW_ROWS)
    assert set(dataset.points().inputFiles()) == set(
        filled[STAGING].read().inputFiles()
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (insights.step_goal_progress, DAILY),
        (insights.monthly_trends, DAILY),
        (insights.sleep_stage_timeline, SLEEP_STAGE_HOURS),
        (insights.sleep_stage_share, SLEEP_STAGE_HOURS),
    ],
)
def test_dashboard_reads_only_materialized_report_and_matches_raw_log_result(
    spark, tmp_path, filled, query, table
):
    make_raw_points_df(spark, TWO_WEEK_RAW_ROWS).write.parquet(
        f"{tmp_path}/raw_points.parquet"
    )
    assert set(query(spark, filled.root).inputFiles()) == set(
        filled[table].read().inputFiles()
    )
    assert_same_rows(query(spark, filled.root), query(spark, str(tmp_path)))


def test_overview_prunes_partitions_outside_date_range(spark, filled):
    overview_df = insights.last_month_overview(
        spark, filled.root, as_of="2024-02-07 09:00"
    )
    assert {Path(file).parent.name for file in overview_df.inputFiles()} == {
        "date=2024-01-08",
        "date=2024-01-15",
    }


def test_invalid_points_are_quarantined_and_invalid_report_is_not_published(
    spark, warehouse
):
    publish_checked_daily(
        warehouse, staged_points(make_raw_points_df(spark, [LATE_STEPS, INVALID_STEPS]))
    )
    assert collect_sorted_rows(warehouse[QUARANTINE].read(), "failed_checks") == [
        (["not_null:end_time", "non_negative:value"],)
    ]
    report = warehouse[CHECKED_DAILY]
    with pytest.raises(ChecksFailed, match="no_duplicate_records"):
        publish(report, report.read().union(report.read()), ALL_TIME)
    assert collect_sorted_rows(report.read()) == [(1, "2024-01-03", "steps", 200, 1, 1)]


def test_requests_use_point_in_time_data_and_full_refresh_overwrites_earlier_results(
    spark, warehouse
):
    requests = [
        (1, 1, "2024-01-16", "2024-01-01", "2024-01-20", None, None),
        (2, 1, "2024-01-16", "2024-01-01", "2024-01-02", ["steps"], True),
        (3, 1, "2024-01-18", "2024-01-08", "2024-01-09", None, False),
        (4, 1, "2024-01-19", "2024-01-08", "2024-01-08", None, True),
    ]
    apply_requests(
        warehouse,
        make_raw_points_df(spark, TWO_WEEK_RAW_ROWS),
        make_input_df(spark, "run_requests", requests),
        FEEDS,
    )
    assert collect_sorted_rows(
        warehouse[REQUESTED_STAGING].read(), "request_id", "value"
    ) == [(2, 4000), (2, 5500), (3, 700)]
    assert collect_sorted_rows(
        warehouse[REJECTED_REQUESTS].read(), "request_id", "status"
    ) == [(4, "empty_range")]
