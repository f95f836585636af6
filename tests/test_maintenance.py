"""Test materialized user reports, compaction and erasure against hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulselake.periods import ALL_TIME, RunWindow
from pulselake.warehouse.compaction import COMPACTIONS, compact_raw
from pulselake.warehouse.erasure import ERASURES, erase_accounts
from pulselake.warehouse.layout import RAW
from pulselake.warehouse.user_reports import UserReport, maintain_report
from tests.rows import TWO_WEEK_RAW_ROWS, make_raw_points_df, collect_sorted_rows

DAILY_ROW_COUNTS_SQL = """
    SELECT start_date AS day, count(*) AS rows FROM raw
    WHERE start_time >= :start_datetime AND start_time < :end_datetime GROUP BY ALL HAVING rows = 1
"""


def test_user_report_rerun_overwrites_only_its_window(spark, warehouse):
    def refresh_and_get_days(window, full_refresh=False):
        table = maintain_report(
            warehouse,
            UserReport("lonely", DAILY_ROW_COUNTS_SQL, "day"),
            window,
            full_refresh,
        )
        return [int(day[-2:]) for (day,) in collect_sorted_rows(table.read(), "day")]

    warehouse[RAW].append(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))
    assert refresh_and_get_days(ALL_TIME) == [3, 7, 8, 15]
    warehouse[RAW].append(
        make_raw_points_df(
            spark,
            [
                (2, "steps", "2024-01-20", f"2024-01-0{day}", None, 1)
                for day in (3, 7, 9)
            ],
        )
    )
    assert refresh_and_get_days(
        RunWindow.between("2024-01-07 12:00", "2024-01-10")
    ) == [3, 8, 9, 15]
    assert refresh_and_get_days(
        RunWindow.between("2024-01-09", "2024-01-10"), full_refresh=True
    ) == [9]


def test_user_report_requires_valid_table_name_and_temporal_key(warehouse):
    with pytest.raises(ValueError, match="table name"):
        UserReport("../raw", DAILY_ROW_COUNTS_SQL, "day")
    with pytest.raises(ValueError, match="no date or timestamp column rows"):
        maintain_report(
            warehouse, UserReport("lonely", DAILY_ROW_COUNTS_SQL, "rows"), ALL_TIME
        )


def test_compaction_keeps_version_at_horizon_and_all_later_or_undated_rows(
    spark, warehouse
):
    versions = [
        (1, "steps", f"2024-01-0{day}", "2024-01-01", None, day) for day in (2, 3, 4, 5)
    ]
    warehouse[RAW].append(
        make_raw_points_df(
            spark, 2 * [*versions, (1, "steps", "2024-01-02", None, None, 0)]
        )
    )
    for horizon in ("2024-01-04", "2024-01-05", "2024-01-05"):
        compact_raw(warehouse, horizon)
    assert collect_sorted_rows(warehouse[RAW].read(), "value") == [
        (0,),
        (0,),
        (4,),
        (5,),
        (5,),
    ]
    assert collect_sorted_rows(
        warehouse[COMPACTIONS].read(), "rows_before", "rows_after"
    ) == [(5, 5), (7, 5), (10, 7)]


def test_erasure_removes_account_from_all_files_and_is_idempotent(spark, warehouse):
    account_df = make_raw_points_df(
        spark,
        [
            (2, "steps", "2024-01-20", start, None, 1)
            for start in ("2024-01-01", "2000-01-01", None)
        ],
    )
    warehouse[RAW].append(
        make_raw_points_df(spark, 2 * TWO_WEEK_RAW_ROWS).union(account_df)
    )
    assert collect_sorted_rows(erase_accounts(warehouse, account_df)) == [
        ("raw", 1, False, 34, 34),
        ("raw", 2, True, 3, 0),
    ]
    files = set(Path(warehouse[RAW].path).rglob("*.parquet"))
    assert {
        subject_id
        for file in files
        for subject_id in pq.ParquetFile(file).read()["subject_id"].to_pylist()
    } == {1}
    erase_accounts(warehouse, account_df)
    assert (
        set(Path(warehouse[RAW].path).rglob("*.parquet")) == files
        and warehouse[ERASURES].read().count() == 3
    )
