"""DuckDB reference SQL for this package's queries, used by the tests to validate the Spark results."""

from pulselake.operators.sql import LAYERS, staging_sql, weekly_sql
from pulselake.sources.sql import RESPONSES

_VERSION_COLUMNS = "subject_id, data_type, start_time, end_time, value, extracted_at"

_RELOAD_WINDOW_FILTER = (
    "(start_time >= '2026-03-17 06:30:00' AND start_time < '2026-03-21 18:00:00')"
)

STAGING_AFTER_REPLACEMENTS = f"""
WITH {LAYERS}, stored AS ({staging_sql("raw WHERE extracted_at < '2026-03-20'")})
SELECT {_VERSION_COLUMNS}
FROM (FROM stored WHERE NOT {_RELOAD_WINDOW_FILTER} UNION ALL FROM staged WHERE {_RELOAD_WINDOW_FILTER})
WHERE start_time < '2026-03-08' OR start_time >= '2026-03-09 12:00:00'
"""

WEEKLY_AFTER_MIDWEEK_UPDATE = f"""
WITH {LAYERS}, stored AS ({staging_sql("raw WHERE extracted_at < '2026-03-19'")})
SELECT * EXCLUDE (days_with_data)
FROM (
    FROM ({weekly_sql("stored")}) WHERE week_start NOT IN ('2026-03-16', '2026-03-23')
    UNION ALL FROM weekly WHERE week_start IN ('2026-03-16', '2026-03-23')
)
"""

STAGING_AFTER_MERGE = f"""
WITH {LAYERS}, {RESPONSES}, source AS ({staging_sql("landed")})
SELECT {_VERSION_COLUMNS},
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER point = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM (SELECT *, true AS is_stored FROM staged UNION ALL SELECT *, false FROM source)
WINDOW point AS (PARTITION BY subject_id, data_type, start_time)
QUALIFY row_number() OVER (point ORDER BY extracted_at DESC, is_stored DESC) = 1
"""

STAGING_AFTER_DELETE_INSERT = f"""
WITH {LAYERS}, {RESPONSES},
source AS ({staging_sql("decoded WHERE start_time >= range_start AND start_time < range_end")})
SELECT {_VERSION_COLUMNS} FROM staged ANTI JOIN source USING (subject_id, data_type, date)
UNION ALL SELECT {_VERSION_COLUMNS} FROM source
"""

LATEST_POINT_PER_SERIES = f"""
WITH {LAYERS}
SELECT subject_id, data_type, count(*) AS points, max(start_time) AS latest_start,
       last(value ORDER BY start_time) AS latest_value, last(extracted_at ORDER BY start_time) AS extracted_at
FROM staged GROUP BY ALL
"""

HOURLY_ACTIVITY_IN_MARCH = f"""
WITH {LAYERS}
SELECT date_trunc('hour', start_time) AS hour_start, data_type, count(*) AS points,
       count(DISTINCT subject_id) AS subjects, avg(value) AS mean_value
FROM staged WHERE date BETWEEN '2026-03-01' AND '2026-03-28' GROUP BY ALL
"""

_LATE_MARCH_FILTER = "date BETWEEN '2026-03-22' AND '2026-03-31'"

ACTIVE_HOURS_AFTER_UPDATE = f"""
WITH {LAYERS}, stored AS ({staging_sql("raw WHERE extracted_at < '2026-03-25'")})
SELECT subject_id, date_trunc('hour', start_time) AS hour_start, sum(value) FILTER (data_type = 'steps') AS steps,
       avg(value) FILTER (data_type = 'heart_rate' AND value > 0) AS avg_bpm
FROM (FROM stored WHERE NOT {_LATE_MARCH_FILTER} UNION ALL FROM staged WHERE {_LATE_MARCH_FILTER})
GROUP BY ALL HAVING steps >= 1000
"""

COMPACTED_LOG = f"""
WITH {LAYERS}
FROM raw WHERE extracted_at >= '2026-03-18' OR start_time IS NULL
UNION ALL BY NAME SELECT {_VERSION_COLUMNS} FROM ({staging_sql("raw WHERE extracted_at < '2026-03-18'")})
"""

_SUBJECT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, subject_id FROM {table_name}"
    for table_name in "feed_responses run_requests source_catalogs raw staging daily weekly sleep_stages".split()
)

ERASURE_COUNTS = f"""
WITH {LAYERS}, staging AS (FROM staged)
SELECT table_name, subject_id, subject_id NOT IN (SELECT subject_id FROM subjects) AS erased,
       copies AS rows_before, if(subject_id IN (SELECT subject_id FROM subjects), copies, 0) AS rows_after
FROM (SELECT *, count(*) AS copies FROM ({_SUBJECT_ROWS_SQL}) GROUP BY ALL)
"""
