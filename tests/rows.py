"""Helpers for building small test DataFrames and collecting results. All timestamps are UTC."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulselake.periods import Moment, to_instant
from pulselake.sources.feeds import Feed
from tests import odd_tables

FEEDS = [Feed(*feed) for feed in odd_tables.FEEDS]

# Two weeks of hand-written data for a single subject. 2024-01-01 is a Monday.
TWO_WEEK_RAW_ROWS = [
    (1, "steps", "2024-01-16", "2024-01-01 00:00:00", "2024-01-01 01:00:00", 4000),
    (1, "steps", "2024-01-17", "2024-01-01 00:00:00", "2024-01-01 01:00:00", 4500),
    (1, "steps", "2024-01-16", "2024-01-01 00:30:00", "2024-01-01 01:30:00", 5500),
    (1, "steps", "2024-01-16", "2024-01-07 23:59:30", "2024-01-08 00:00:20", 300),
    (1, "steps", "2024-01-16", "2024-01-08 00:00:00", "2024-01-08 00:15:00", 700),
    (1, "steps", "2024-01-16", "2024-01-15 00:00:00", "2024-01-15 00:15:00", 999),
    (1, "heart_rate", "2024-01-16", "2024-01-01 23:00:00", "2024-01-01 23:00:00", 60),
    (1, "heart_rate", "2024-01-16", "2024-01-01 23:45:00", "2024-01-01 23:45:00", 80),
    (1, "heart_rate", "2024-01-16", "2024-01-02 00:30:00", "2024-01-02 00:30:00", 52),
    (1, "heart_rate", "2024-01-16", "2024-01-03 12:00:00", "2024-01-03 12:00:00", 0),
    (1, "sleep", "2024-01-16", "2024-01-01 23:00:00", "2024-01-02 00:30:00", 4),
    (1, "sleep", "2024-01-16", "2024-01-02 00:30:00", "2024-01-02 01:30:59", 5),
    (1, "sleep", "2024-01-16", "2024-01-02 01:31:00", "2024-01-02 02:01:00", 6),
    (1, "sleep", "2024-01-16", "2024-01-02 02:01:00", "2024-01-02 02:16:00", 1),
    (1, "sleep", "2024-01-16", "2024-01-02 02:16:00", "2024-01-02 02:31:00", 3),
    (1, "sleep", "2024-01-16", "2024-01-02 02:31:00", "2024-01-02 04:31:00", 2),
    (1, "sleep", "2024-01-16", "2024-01-02 04:31:00", "2024-01-02 05:01:00", 0),
]


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of input table ``table_name``. Timestamps may be given as strings."""
    column_types = odd_tables.SCHEMAS[table_name]

    def coerce_value(column: str, value: object) -> object:
        return (
            to_instant(value)
            if value and pa.types.is_timestamp(column_types[column])
            else value
        )

    records = [
        {
            column: coerce_value(column, value)
            for column, value in zip(column_types, row)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_raw_points_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build raw points from ``(subject_id, data_type, extracted_at, start_time, end_time, value)`` tuples."""
    return make_input_df(spark, "raw_points", rows)


def make_responses_df(
    spark: SparkSession, bodies: Iterable[str | None], source_id: str = "feed:steps"
) -> DataFrame:
    """Build one feed response per body for subject 1, with IDs starting at 0."""
    rows = (
        (index, 1, source_id, "0-0", "2024-01-16 00:00:00.000001", body)
        for index, body in enumerate(bodies)
    )
    return make_input_df(spark, "feed_responses", rows)


def make_response_body(*points: tuple[Moment, int]) -> str:
    """Build a JSON response body from ``(start, value)`` pairs."""
    samples = (
        (str(odd_tables.nanos(to_instant(start))), value) for start, value in points
    )
    records = [
        {"startTimeNanos": ts, "endTimeNanos": ts, "value": [{"intVal": value}]}
        for ts, value in samples
    ]
    return json.dumps({"point": records})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and timestamps converted to strings."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return str(to_instant(value).replace(tzinfo=None))
        return str(value) if isinstance(value, date) else value

    records = df.select(*(columns or df.columns)).toArrow().to_pylist()
    rows = [tuple(map(normalize_value, record.values())) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
