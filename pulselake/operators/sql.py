"""Reference implementations of staging and the reports in DuckDB SQL.

Each package's ``sql`` module reimplements its queries as directly as possible, without regard for
scale, to give the tests an independent reference for the Spark jobs. This module holds the shared
SQL fragments. Timestamps are timezone-naive UTC.
"""


def utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def staging_sql(raw_table: str) -> str:
    return f"""
    SELECT subject_id, data_type, start_time, end_time, value, extracted_at,
           date_sub('minute', start_time, end_time) AS minutes,
           CASE WHEN data_type = 'sleep' AND value IN (1, 2, 3, 4, 5, 6)
                THEN ['awake', 'sleep', 'out_of_bed', 'light', 'deep', 'rem'][value::INT] END AS sleep_stage,
           start_time::DATE AS date
    FROM (
        SELECT DISTINCT ON (subject_id, data_type, start_time) * FROM {raw_table}
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST
    )
    WHERE start_time IS NOT NULL"""


METRIC_VALUE = """
    CASE data_type WHEN 'heart_rate' THEN avg(value) WHEN 'sleep' THEN sum(minutes) / 60 ELSE sum(value) END"""


def daily_sql(staged_table: str) -> str:
    return f"""
    SELECT subject_id, date, data_type, {METRIC_VALUE} AS metric_value, count(*) AS points
    FROM {staged_table} GROUP BY subject_id, date, data_type"""


def weekly_sql(staged_table: str) -> str:
    return f"""
    SELECT subject_id, date_trunc('week', date)::DATE AS week_start, data_type,
           {METRIC_VALUE} / if(data_type = 'sleep', count(DISTINCT date), 1) AS metric_value,
           count(DISTINCT date) AS days_with_data
    FROM {staged_table} GROUP BY subject_id, week_start, data_type"""


def sleep_stages_sql(staged_table: str) -> str:
    return f"""
    SELECT subject_id, date, sleep_stage, sum(minutes) / 60 AS duration_hours
    FROM {staged_table} WHERE data_type = 'sleep' GROUP BY ALL"""


def all_reports_sql(staged_table: str) -> str:
    return f"""
    SELECT 'daily' AS report, subject_id, date AS bucket, data_type AS label, metric_value AS amount
    FROM ({daily_sql(staged_table)})
    UNION ALL SELECT 'weekly', * EXCLUDE (days_with_data) FROM ({weekly_sql(staged_table)})
    UNION ALL SELECT 'sleep_stages', * FROM ({sleep_stages_sql(staged_table)})"""


RAW = f"""raw AS (
    SELECT subject_id, data_type, {utc("extracted_at")} AS extracted_at,
           {utc("start_time")} AS start_time, {utc("end_time")} AS end_time, value
    FROM raw_points
)"""

LAYERS = f"""{RAW},
staged AS ({staging_sql("raw")}),
daily AS ({daily_sql("staged")}),
weekly AS ({weekly_sql("staged")}),
sleep_stages AS ({sleep_stages_sql("staged")})"""
