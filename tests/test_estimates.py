"""Compare approximate aggregations with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.diagnostics import estimates, queries
from pulselake.operators.sql import LAYERS
from tests.comparing import run_sql

parametrize_all_datasets = pytest.mark.parametrize(
    "data", ["large_data", "odd_data", "no_data"]
)


def index_by_key(table, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_all_datasets
def test_approx_active_subjects_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_columns = ("grain", "period_start", "data_type")
    sql = f"""WITH {LAYERS}
        SELECT grain, date_trunc(grain, date)::DATE AS period_start, data_type, count(DISTINCT subject_id) AS subjects
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM staged) GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), *key_columns)
    estimated = index_by_key(
        queries.approx_active_subjects(spark, data_dir).toArrow(), *key_columns
    )
    assert estimated.keys() == exact.keys()
    assert all(
        is_close(estimated[key]["subjects"], exact[key]["subjects"]) for key in exact
    )


@parametrize_all_datasets
def test_approx_raw_redundancy_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_columns = ("week_start", "data_type", "raw_rows")
    sql = f"""WITH {LAYERS}
        SELECT date_trunc('week', start_time)::DATE AS week_start, data_type, count(*) AS raw_rows,
               count(DISTINCT (subject_id, start_time)) AS points
        FROM raw WHERE start_time IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), *key_columns)
    estimated = index_by_key(
        queries.approx_raw_redundancy(spark, data_dir).toArrow(), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert is_close(row["points"], exact[key]["points"])
        assert row["rows_per_point"] == row["raw_rows"] / row["points"] >= 1


@parametrize_all_datasets
def test_heart_rate_quantile_rank_error_is_within_half_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_columns = ("date", "samples")
    sql = f"""WITH {LAYERS}
        SELECT date, count(*) AS samples, list(value ORDER BY value) AS sorted
        FROM staged WHERE data_type = 'heart_rate' AND value > 0 GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), *key_columns)
    estimated = index_by_key(
        queries.approx_heart_rate_quantiles(spark, data_dir).toArrow(), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        sorted_values = exact[key]["sorted"]
        size = row["samples"]
        for column, p in estimates.HEART_RATE_QUANTILES.items():
            min_rank = max(math.floor((p - 0.005) * size), 1)
            max_rank = min(math.ceil((p + 0.005) * size), size)
            assert (
                sorted_values[min_rank - 1]
                <= row[column]
                <= sorted_values[max_rank - 1]
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_register_count(spark):
    num_subjects = 200_000
    raw_df = spark.range(3 * num_subjects).select(
        (F.col("id") % num_subjects).alias("subject_id"),
        F.lit("steps").alias("data_type"),
        F.timestamp_seconds(86400 * F.floor(F.col("id") / num_subjects)).alias(
            "start_time"
        ),
    )
    np.testing.assert_allclose(
        estimates.estimate_active_subjects(raw_df).toArrow()["subjects"],
        [num_subjects] * 5,
        rtol=0.03,
    )
    np.testing.assert_allclose(
        estimates.estimate_raw_redundancy(raw_df).toArrow()["points"],
        [3 * num_subjects],
        rtol=0.03,
    )
