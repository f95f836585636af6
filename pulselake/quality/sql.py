"""DuckDB reference SQL for this package's queries, used in tests to verify the Spark results."""

from pulselake.operators.sql import LAYERS

_CHECK_RESULT_SELECT = "SELECT *, 0::BIGINT AS expected, observed = 0 AS passed"

_DUPLICATE_POINT_COUNT = (
    "SELECT count(*) - count(DISTINCT (subject_id, data_type, start_time)) FROM staged"
)

DECLARED_CHECK_RESULTS = f"""
WITH {LAYERS}
{_CHECK_RESULT_SELECT} FROM (VALUES
    ('staging', 'not_null', 'data_type', (SELECT count(*) FROM staged WHERE data_type IS NULL)),
    ('staging', 'not_null', 'start_time', (SELECT count(*) FROM staged WHERE start_time IS NULL)),
    ('staging', 'not_null', 'end_time', (SELECT count(*) FROM staged WHERE end_time IS NULL)),
    ('staging', 'non_negative', 'duration_hours', (SELECT count(*) FROM staged WHERE minutes < 0)),
    ('staging', 'non_negative', 'value', (SELECT count(*) FROM staged WHERE value < 0)),
    ('staging', 'no_duplicate_records', '*', ({_DUPLICATE_POINT_COUNT})),
    ('daily', 'non_negative', 'metric_value', (SELECT count(*) FROM daily WHERE metric_value < 0)),
    ('weekly', 'non_negative', 'metric_value', (SELECT count(*) FROM weekly WHERE metric_value < 0))
) checks(table_name, check_name, column_name, observed)
"""


def _key_violations_sql(
    layer_name: str, table: str, first_key: str, second_key: str
) -> str:
    return f"""
    SELECT '{layer_name}' AS table_name, count(*) AS distinct_keys, count(*) FILTER (repeats) AS repeated_keys,
           count(*) FILTER (has_null) AS null_keys, count(*) FILTER (repeats OR has_null) AS observed,
           observed = 0 AS passed
    FROM (
        SELECT count(*) > 1 AS repeats, subject_id IS NULL OR {first_key} IS NULL OR {second_key} IS NULL AS has_null
        FROM {table} GROUP BY subject_id, {first_key}, {second_key}
    )"""


KEY_VIOLATIONS = f"""
WITH {LAYERS}
{_key_violations_sql("raw", "raw", "data_type", "start_time")}
UNION ALL {_key_violations_sql("staging", "staged", "data_type", "start_time")}
UNION ALL {_key_violations_sql("daily", "daily", "data_type", "date")}
UNION ALL {_key_violations_sql("weekly", "weekly", "data_type", "week_start")}
UNION ALL {_key_violations_sql("sleep_stages", "sleep_stages", "date", "sleep_stage")}
"""

LAYER_SUMMARIES = f"""
WITH {LAYERS}
SELECT 'raw' AS table_name, count(*) AS row_count, min(start_time)::DATE AS first_date,
       max(start_time)::DATE AS last_date
FROM raw
UNION ALL SELECT 'staging', count(*), min(date), max(date) FROM staged
UNION ALL SELECT 'daily', count(*), min(date), max(date) FROM daily
UNION ALL SELECT 'weekly', count(*), min(week_start), max(week_start) FROM weekly
UNION ALL SELECT 'sleep_stages', count(*), min(date), max(date) FROM sleep_stages
"""

PLAUSIBILITY_RESULTS = f"""
WITH {LAYERS}
{_CHECK_RESULT_SELECT} FROM (VALUES
    ('no_duplicate_records', ({_DUPLICATE_POINT_COUNT})),
    ('no_repeated_raw_rows', (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw))),
    ('no_future_points', (SELECT count(*) FROM staged WHERE start_time > extracted_at)),
    ('known_subjects', (SELECT count(DISTINCT subject_id) FROM raw ANTI JOIN subjects USING (subject_id))),
    ('sleep_within_a_day', (SELECT count(*) FROM daily WHERE data_type = 'sleep' AND metric_value > 24))
) checks(check_name, observed)
"""

INPUT_RULE_RESULTS = f"""
{_CHECK_RESULT_SELECT} FROM (VALUES
    ('raw_points', 'not_null', 'start_time', (SELECT count(*) FROM raw_points WHERE start_time IS NULL)),
    ('raw_points', 'not_null', 'end_time', (SELECT count(*) FROM raw_points WHERE end_time IS NULL)),
    ('raw_points', 'positive', 'value', (SELECT count(*) FROM raw_points WHERE value <= 0)),
    ('raw_points', 'accepted_values', 'data_type',
     (SELECT count(*) FROM raw_points WHERE data_type NOT IN ('steps', 'heart_rate', 'sleep'))),
    ('feed_responses', 'unique', 'response_id',
     (SELECT count(response_id) - count(DISTINCT response_id) FROM feed_responses)),
    ('feed_responses', 'not_null', 'body', (SELECT count(*) FROM feed_responses WHERE body IS NULL)),
    ('subjects', 'unique', 'subject_id', (SELECT count(subject_id) - count(DISTINCT subject_id) FROM subjects)),
    ('subjects', 'not_null', 'time_zone', (SELECT count(*) FROM subjects WHERE time_zone IS NULL))
) checks(table_name, check_name, column_name, observed)
"""
