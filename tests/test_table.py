import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulselake.metrics import SERIES_KEY
from pulselake.operators.staging import staged_points
from pulselake.periods import ALL_TIME, RunWindow
from pulselake.warehouse.layout import RAW, STAGING, Warehouse
from pulselake.warehouse.upserts import delete_insert, insert_missing, merge
from pulselake.warehouse.views import create_current_points_view, run_windowed_sql
from tests.rows import TWO_WEEK_RAW_ROWS, make_raw_points_df, collect_sorted_rows


@pytest.fixture
def staging(spark, warehouse):
    warehouse[STAGING].append(
        staged_points(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    )
    return warehouse[STAGING]


def steps(spark, *points):
    """Build a DataFrame of staged step points from ``(subject_id, extracted_at, start_time, value)`` tuples."""
    rows = [
        (subject_id, "steps", extracted_at, start_time, start_time, value)
        for subject_id, extracted_at, start_time, value in points
    ]
    return staged_points(make_raw_points_df(spark, rows))


def read_step_values(table):
    return [
        value
        for (value,) in collect_sorted_rows(
            table.read().filter("data_type = 'steps'"), "value"
        )
    ]


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse[STAGING].read()
    assert df.isEmpty() and df.columns == warehouse[STAGING].schema.names


def test_files_are_partitioned_by_day_and_sorted_by_metric_with_min_max_stats(staging):
    files = list(Path(staging.path).glob("start_date=*/*.parquet"))
    assert len({file.parent for file in files}) == 6
    for file in files:
        parquet_file = pq.ParquetFile(file)
        rows = parquet_file.read().to_pylist()
        assert {f"start_date={row['start_time']:%Y-%m-%d}" for row in rows} == {
            file.parent.name
        }
        assert rows == sorted(
            rows, key=lambda row: (row["data_type"], row["start_time"])
        )
        assert parquet_file.metadata.row_group(0).column(2).statistics.has_min_max


def test_windowed_read_prunes_partitions(staging):
    df = staging.read(RunWindow.between("2024-01-07 12:00", "2024-01-08 00:00:01"))
    assert collect_sorted_rows(df, "value") == [(300,), (700,)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "start_date=2024-01-07",
        "start_date=2024-01-08",
    }


def test_replace_with_empty_input_clears_partition_for_plain_parquet_reader(
    spark, staging
):
    day_window = RunWindow.between("2024-01-08", "2024-01-09")
    staging.replace(steps(spark), day_window)
    assert spark.read.parquet(staging.path).count() == 15
    staging.replace(steps(spark, (1, "2024-02-01", "2024-01-08 05:00", 8)), day_window)
    assert read_step_values(staging) == [8, 300, 999, 4500, 5500]


def test_partial_day_replace_preserves_other_rows_and_partitions(spark, staging):
    other_days = RunWindow.between("2024-01-02", None)
    files_before = set(staging.read(other_days).inputFiles())
    replacement_df = steps(
        spark,
        (1, "2024-02-01", "2024-01-01 00:15", 1),
        (1, "2024-02-01", "2024-01-02 09:00", 2),
    )
    for _ in range(2):
        staging.replace(
            replacement_df, RunWindow.between("2024-01-01 00:15", "2024-01-01 12:00")
        )
        assert (
            read_step_values(staging) == [1, 300, 700, 999, 4500]
            and staging.read().count() == 16
        )
    assert set(staging.read(other_days).inputFiles()) == files_before


def test_failed_rewrite_leaves_table_unchanged(staging):
    rows_before = collect_sorted_rows(staging.read())
    failing_expr = F.when(
        F.col("value") == 700, F.raise_error(F.lit("power cut"))
    ).otherwise(1)
    with pytest.raises(Exception, match="power cut"):
        staging.rewrite_days(ALL_TIME, staging.read().withColumn("value", failing_expr))
    assert collect_sorted_rows(staging.read()) == rows_before


def test_task_output_from_interrupted_append_is_never_published(spark, staging):
    source_df = steps(spark, (2, "2024-02-01", "2024-01-08", 2))
    source_df.write.parquet(
        f"{staging.path}/_temporary/0/task_202401010000_0001_m_000000/start_date=2024-01-08"
    )
    insert_missing(staging, source_df)
    assert read_step_values(staging) == [2, 300, 700, 999, 4500, 5500]


def simulate_interrupted_swap(table, day):
    """Simulate a rewrite of the ``day`` partition killed after removing the old files but before adding the new ones."""
    swap_dir = Path(table.path, ".spark-staging-killed")
    swap_dir.mkdir()
    (swap_dir / "_SUCCESS").touch()
    shutil.move(Path(table.path, f"start_date={day}"), swap_dir)


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(lambda table, df: merge(table, df, ["extracted_at"]), id="merge"),
        pytest.param(
            lambda table, df: delete_insert(table, df, SERIES_KEY), id="delete_insert"
        ),
        pytest.param(
            lambda table, df: table.replace(df, ALL_TIME, F.col("subject_id") == 2),
            id="replace",
        ),
    ],
)
def test_partition_removed_by_interrupted_swap_is_restored_once(spark, staging, change):
    simulate_interrupted_swap(staging, "2024-01-08")
    change(staging, steps(spark, (2, "2024-02-01", "2024-01-08", 2)))
    staging.append(steps(spark, (3, "2024-02-01", "2024-01-15", 3)))
    assert read_step_values(staging) == [2, 3, 300, 700, 999, 4500, 5500]


def test_rewrite_interrupted_before_swap_is_ignored(spark, staging):
    uncommitted_df = steps(spark, (2, "2024-02-01", "2024-01-08", 2))
    uncommitted_df.write.parquet(
        f"{staging.path}/.spark-staging-killed/start_date=2024-01-08"
    )
    merge(staging, steps(spark, (3, "2024-02-01", "2024-01-08", 3)), ["extracted_at"])
    assert read_step_values(staging) == [3, 300, 700, 999, 4500, 5500]


def test_rebuild_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / STAGING.name / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(ValueError, match="notes.txt"):
        Warehouse(spark, str(tmp_path))[STAGING].rebuild(steps(spark))
    assert unrelated_file.exists()


def test_merge_upserts_only_strictly_newer_rows_and_is_idempotent(spark, staging):
    source_df = steps(
        spark,
        (1, "2024-01-16", "2024-01-01", 1),
        (1, "2024-01-16", "2024-01-08", 9000),
        (1, "2024-01-17", "2024-01-15", 3),
        (2, "2024-01-01", "2024-01-15", 4),
    )
    for _ in range(2):
        merge(staging, source_df, newer_by=["extracted_at"])
        assert read_step_values(staging) == [3, 4, 300, 700, 4500, 5500]


def test_delete_insert_preserves_other_subjects_and_metrics_in_partition(
    spark, staging
):
    staging.append(steps(spark, (2, "2024-01-16", "2024-01-01", 2)))
    for _ in range(2):
        delete_insert(
            staging,
            steps(spark, (1, "2024-01-02", "2024-01-01 09:00", 1)),
            on=SERIES_KEY,
        )
        assert (
            read_step_values(staging) == [1, 2, 300, 700, 999]
            and staging.read().count() == 16
        )


def test_insert_missing_adds_each_new_key_once(spark, staging):
    source_df = steps(
        spark, (1, "2024-02-01", "2024-01-08", 1), (2, "2024-02-01", "2024-01-08", 2)
    )
    for _ in range(2):
        insert_missing(staging, source_df.union(source_df))
        assert read_step_values(staging) == [2, 300, 700, 999, 4500, 5500]


def test_view_created_on_empty_raw_table_reflects_later_appends(spark, warehouse):
    create_current_points_view(warehouse[RAW], "live")
    for rows, expected_count in (
        (TWO_WEEK_RAW_ROWS[:0], 0),
        (TWO_WEEK_RAW_ROWS[:3], 2),
        (TWO_WEEK_RAW_ROWS, 16),
    ):
        warehouse[RAW].append(make_raw_points_df(spark, rows))
        assert spark.table("live").count() == expected_count


def test_date_filter_on_view_is_pushed_down_to_partitions(spark, warehouse, capsys):
    create_current_points_view(warehouse[RAW], "live")
    warehouse[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    filtered_df = spark.table("live").filter("start_date = DATE '2024-01-08'")
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*2024-01-08", capsys.readouterr().out)
    assert collect_sorted_rows(filtered_df, "value") == [(700,)]


def test_windowed_sql_binds_date_bounds_expanded_to_whole_days(spark):
    window = RunWindow.between("2024-01-01 23:00", "2024-01-03 00:01")
    date_bounds_df = run_windowed_sql(
        spark, "SELECT :start_date AS first, :end_date AS after", window, {}
    )
    assert collect_sorted_rows(date_bounds_df) == [("2024-01-01", "2024-01-04")]


def test_windowed_sql_accepts_any_bounded_window(spark, staging):
    sql = "SELECT count(*) AS points FROM staging WHERE start_time >= :start_datetime AND start_time < :end_datetime"
    for end, expected_count in (("2024-01-01 00:30", 1), ("2024-01-15", 15)):
        window = RunWindow.between("2024-01-01", end)
        assert collect_sorted_rows(
            run_windowed_sql(spark, sql, window, {"staging": staging.read()})
        ) == [(expected_count,)]
    with pytest.raises(ValueError, match="both bounds"):
        run_windowed_sql(spark, sql, ALL_TIME, {})
