"""DuckDB reference queries used by the tests to verify the final output of the streaming jobs."""

from pulselake.insights.sql import NIGHTS
from pulselake.operators.sql import LAYERS, RAW, all_reports_sql, staging_sql
from pulselake.sources.sql import RESPONSES

REPORTS_FROM_RESPONSES = f"""WITH {RESPONSES}, staged AS ({staging_sql("landed")}) {all_reports_sql("staged")}"""

POINTS_RECEIVED_ONCE = f"""
WITH {RESPONSES}
SELECT response_id, point_index, subject_id, data_type, extracted_at, start_time, end_time, value
FROM decoded WHERE is_original
"""

GOALS_REACHED = f"""
WITH {LAYERS}
SELECT subject_id, date, sum(value) AS steps, min(start_time) FILTER (so_far >= 10000) AS reached_at
FROM (
    SELECT *, sum(value) OVER (PARTITION BY subject_id, date ORDER BY start_time) AS so_far
    FROM staged WHERE data_type = 'steps' AND value IS NOT NULL
)
GROUP BY ALL HAVING steps >= 10000
"""

NIGHT_SPANS = f"SELECT subject_id, night_start, night_end, segments FROM ({NIGHTS})"

FEED_FRESHNESS = f"""
WITH {RAW}
SELECT *, latest_start < (SELECT max(extracted_at) - INTERVAL 72 HOUR FROM raw) AS is_stale
FROM (
    SELECT subject_id, data_type, max(start_time) AS latest_start, max(extracted_at) AS last_extracted_at
    FROM raw WHERE data_type IN ('steps', 'heart_rate', 'sleep') AND start_time <= extracted_at GROUP BY ALL
)
"""

LOAD_QUALITY = f"""
WITH {RAW}
SELECT date_trunc('hour', extracted_at) AS hour_start, data_type, count(*) AS row_count,
       count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS null_times,
       count(*) FILTER (value < 0) AS negative_values, count(*) FILTER (end_time < start_time) AS reversed_spans,
       count(*) FILTER (extracted_at > start_time + INTERVAL 72 HOUR) AS late_rows
FROM raw GROUP BY ALL
"""
