import pytest
from pyspark.sql import functions as F

from pulselake.operators.staging import staged_points
from pulselake.quality.audits import (
    SqlCheck,
    check_key,
    parse_sql_checks,
    run_sql_checks,
)
from pulselake.quality.rules import accepted_values, check_table, positive, unique
from pulselake.warehouse.layout import STAGING
from tests.rows import TWO_WEEK_RAW_ROWS, make_raw_points_df, collect_sorted_rows


@pytest.fixture
def staged(spark):
    return staged_points(make_raw_points_df(spark, TWO_WEEK_RAW_ROWS))


def collect_failed_checks(df, rules=STAGING.rules):
    return collect_sorted_rows(
        check_table("staging", df, rules).filter("NOT passed"),
        "check_name",
        "column_name",
        "observed",
    )


@pytest.mark.parametrize(
    "column, value, expected",
    [
        ("end_time", None, [("not_null", "end_time", 1)]),
        ("value", -1, [("non_negative", "value", 1)]),
        ("duration_hours", -1, [("non_negative", "duration_hours", 1)]),
        ("value", None, []),
        (
            "data_type",
            None,
            [("no_duplicate_records", "*", 1), ("not_null", "data_type", 1)],
        ),
        (
            "start_time",
            None,
            [("no_duplicate_records", "*", 1), ("not_null", "start_time", 1)],
        ),
    ],
)
def test_invalid_value_fails_only_relevant_checks(staged, column, value, expected):
    corrupted_df = staged.withColumn(
        column, F.when(F.col("value") == 700, value).otherwise(F.col(column))
    )
    assert collect_failed_checks(corrupted_df) == expected


def test_three_identical_rows_count_as_two_duplicates_of_one_key(staged):
    duplicated_df = staged.union(staged.filter("value = 700")).union(
        staged.filter("value = 700")
    )
    assert collect_failed_checks(duplicated_df) == [("no_duplicate_records", "*", 2)]
    assert collect_sorted_rows(check_key("staging", duplicated_df, STAGING.key)) == [
        ("staging", 16, 1, 0, 1, False)
    ]


def test_value_rules_ignore_nulls(spark):
    df = make_raw_points_df(
        spark,
        [
            (1, "steps", "2024-01-01", None, None, value)
            for value in (None, None, 0, 1, 1, 2)
        ],
    )
    assert collect_failed_checks(
        df, [positive("value"), unique("value"), accepted_values("value", [1])]
    ) == [
        ("accepted_values", "value", 2),
        ("positive", "value", 1),
        ("unique", "value", 1),
    ]


def test_sql_checks_compare_exactly_and_fail_on_empty_result(spark, staged):
    checks = [
        SqlCheck("a", "SELECT count(*) FROM points", 16),
        SqlCheck("b", "SELECT 0.5D"),
        SqlCheck("c", "SELECT 0 FROM points WHERE value > 1e9"),
    ]
    results_df = run_sql_checks(spark, {"points": staged}, checks)
    assert collect_sorted_rows(results_df) == [
        ("a", 16, 16, True),
        ("b", 0.5, 0, False),
        ("c", None, 0, False),
    ]


@pytest.mark.parametrize(
    "toml",
    ["sql = 'SELECT 0'", "[a]\nexpected = 1", "[a]\nsql = 'SELECT 1'\nexpect = 1"],
)
def test_rejects_malformed_sql_check_config(toml):
    with pytest.raises(ValueError, match="must have sql"):
        parse_sql_checks(toml)
