"""DuckDB reference queries that the tests use to verify this package's Spark jobs."""

from pulselake.operators.sql import (
    LAYERS,
    METRIC_VALUE,
    RAW,
    all_reports_sql,
    daily_sql,
    staging_sql,
)
from pulselake.sources.sql import PLANNED_REQUESTS, RESPONSES

RAW_AFTER_INGEST = f"WITH {RAW}, {RESPONSES} FROM raw UNION ALL FROM landed"

REJECTS = f"""
WITH {RESPONSES}
FROM (
    SELECT response_id, NULL::INT AS point_index, subject_id, source_id, extracted_at,
           CASE WHEN doc IS NULL THEN 'unreadable_body' WHEN failed THEN 'service_error' END AS reason
    FROM responses
    UNION
    SELECT response_id, point_index, subject_id, source_id, extracted_at,
           CASE WHEN start_time IS NULL THEN 'bad_start' WHEN end_time IS NULL THEN 'bad_end'
                WHEN first_value IS NULL THEN 'no_value' END
    FROM elements
)
WHERE reason IS NOT NULL AND source_id IN (SELECT source_id FROM metric_feeds)
"""

STAGED_POINTS = f"""
WITH {LAYERS}
SELECT subject_id, data_type, start_time, end_time, minutes / 60 AS duration_hours, value, extracted_at, sleep_stage
FROM staged
"""

DAILY_REPORT = f"WITH {LAYERS} SELECT * EXCLUDE (points) FROM daily"

WEEKLY_REPORT = f"WITH {LAYERS} FROM weekly"

SLEEP_STAGE_REPORT = f"WITH {LAYERS} FROM sleep_stages"


def _replace_date_range_sql(old: str, new: str, first_day: str, last_day: str) -> str:
    in_range = f"date BETWEEN '{first_day}' AND '{last_day}'"
    return f"spliced AS (FROM {old} WHERE NOT {in_range} UNION ALL FROM {new} WHERE {in_range})"


_STAGED_IN_MARCH = (
    f"""earlier AS ({staging_sql("raw WHERE extracted_at < '2026-04-01'")})"""
)

REPORTS_AFTER_LOAD = f"""
WITH {LAYERS}, {RESPONSES},
enlarged AS ({staging_sql("(FROM raw UNION ALL FROM landed)")}),
{_replace_date_range_sql("staged", "enlarged", "2026-03-30", "2026-04-12")}
{all_reports_sql("spliced")}
"""

REPORTS_AFTER_BACKFILL = f"""
WITH {LAYERS},
backfilled AS (FROM staged WHERE date BETWEEN '2026-03-01' AND '2026-03-28')
{all_reports_sql("backfilled")}
"""

REPORTS_AFTER_DAILY_RUN = f"""
WITH {LAYERS}, {_STAGED_IN_MARCH}, {_replace_date_range_sql("earlier", "staged", "2026-03-31", "2026-03-31")}
{all_reports_sql("spliced")}
"""

ALL_REPORTS = f"""WITH {LAYERS} {all_reports_sql("staged")}"""

DAILY_AROUND_SWEEP = f"""
WITH {LAYERS}, {_STAGED_IN_MARCH}, {_replace_date_range_sql("earlier", "staged", "2026-03-29", "2026-03-31")}
SELECT new.*, old.metric_value AS value_before, coalesce(old.points, 0) AS points_before
FROM ({daily_sql("spliced")}) new LEFT JOIN ({daily_sql("earlier")}) old USING (subject_id, date, data_type)
"""

DAILY_FROM_RESPONSES = (
    f"""WITH {RESPONSES}, staged AS ({staging_sql("landed")}) {daily_sql("staged")}"""
)

DAILY_AFTER_HEART_RATE_AND_SLEEP = f"""
WITH {RAW}, {RESPONSES},
staged AS ({staging_sql("(FROM raw UNION ALL FROM landed WHERE data_type IN ('heart_rate', 'sleep'))")})
SELECT * EXCLUDE (points) FROM ({daily_sql("staged")})
"""

POINTS_AFTER_REQUESTS = f"""
WITH {RAW}, {PLANNED_REQUESTS},
calls AS (FROM planned WHERE status = 'ok')
SELECT DISTINCT ON (r.subject_id, r.data_type, start_time)
       r.subject_id, r.data_type, start_time, end_time, value, extracted_at, request_id
FROM raw r JOIN calls c USING (subject_id, data_type)
WHERE start_time >= first_day AND start_time < end_day AND extracted_at <= requested_at
  AND NOT EXISTS (
      FROM calls later
      WHERE later.subject_id = c.subject_id AND later.full_refresh
        AND (later.requested_at, later.request_id) > (c.requested_at, c.request_id)
  )
ORDER BY requested_at DESC, request_id DESC, extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST
"""

DAILY_OF_PASSING_POINTS = f"""
WITH {LAYERS},
judged AS (SELECT *, end_time IS NOT NULL AND minutes >= 0 AND coalesce(value >= 0, true) AS ok FROM staged)
SELECT subject_id, date, data_type, {METRIC_VALUE} AS metric_value,
       count(*) FILTER (ok) AS passed_points, count(*) FILTER (NOT ok) AS quarantined_points
FROM (SELECT * REPLACE (if(ok, value, NULL) AS value, if(ok, minutes, NULL) AS minutes) FROM judged)
GROUP BY subject_id, date, data_type
"""


def _checked_run_sql(
    run_no: int, staging_table: str, report_source: str, heart_rate_blocking: bool
) -> str:
    return f"""
    SELECT {run_no} AS run_no, check_name, blocking, observed, observed = 0 AS passed,
           bool_and(observed = 0 OR NOT blocking) OVER () AS published,
           (SELECT count(*) FROM {staging_table}) AS staging_rows, sizes.*
    FROM (
        SELECT 'no_duplicate_records' AS check_name, true AS blocking,
               count(*) - count(DISTINCT (subject_id, data_type, start_time)) AS observed
        FROM {staging_table}
        UNION ALL SELECT 'positive_heart_rate', {heart_rate_blocking}, count(*) FROM {staging_table} WHERE {_NON_POSITIVE_HEART_RATE}
    ), (
        SELECT count(*) FILTER (report = 'daily') AS daily_rows, count(*) FILTER (report = 'weekly') AS weekly_rows,
               count(*) FILTER (report = 'sleep_stages') AS sleep_stage_rows,
               sum(amount) FILTER (report = 'daily' AND label = 'steps') AS reported_steps
        FROM ({all_reports_sql(report_source)})
    ) sizes"""


_NON_POSITIVE_HEART_RATE = "data_type = 'heart_rate' AND value <= 0"

CHECKED_RUN_OUTCOMES = f"""
WITH {LAYERS}, earlier AS ({staging_sql("raw WHERE extracted_at < '2026-03-25'")}),
after_one AS (WITH {_replace_date_range_sql("earlier", "staged", "2026-03-22", "2026-03-25")} FROM spliced),
after_two AS (WITH {_replace_date_range_sql("earlier", "staged", "2026-03-22", "2026-03-31")} FROM spliced),
reported AS (
    FROM after_one WHERE EXISTS (FROM after_two WHERE {_NON_POSITIVE_HEART_RATE})
    UNION ALL FROM after_two WHERE NOT EXISTS (FROM after_two WHERE {_NON_POSITIVE_HEART_RATE})
)
{_checked_run_sql(1, "after_one", "after_one", False)} UNION ALL {_checked_run_sql(2, "after_two", "reported", True)}
"""
