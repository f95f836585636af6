"""DuckDB reference queries used by the tests to verify this package's Spark jobs."""

from pulselake.operators.sql import LAYERS, RAW, utc


def _parse_nanos_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def _day(expr: str) -> str:
    return f"""if(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND {expr}[:4] BETWEEN '1970' AND '2261', try_cast({expr} AS DATE), NULL)"""


_BODY_AS_JSON_OBJECT = "CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END"

RESPONSES = f"""responses AS (
    SELECT response_id, subject_id, source_id, {utc("extracted_at")} AS extracted_at,
           make_timestamp(split_part(range_id, '-', 1)::BIGINT // 1000) AS range_start,
           make_timestamp(split_part(range_id, '-', 2)::BIGINT // 1000) AS range_end,
           {_BODY_AS_JSON_OBJECT} AS doc, doc IS NULL OR json_exists(doc, '$.error') AS failed,
           row_number() OVER (PARTITION BY response_id) = 1 AS is_original
    FROM feed_responses
),
elements AS (
    SELECT *, {_parse_nanos_sql("(point ->> 'startTimeNanos')")} AS start_nanos,
           make_timestamp(start_nanos // 1000) AS start_time,
           make_timestamp({_parse_nanos_sql("(point ->> 'endTimeNanos')")} // 1000) AS end_time,
           point -> '$.value[0]' AS first_value
    FROM (
        SELECT * EXCLUDE (doc, points), unnest(points) AS point,
               (generate_subscripts(points, 1) - 1)::INT AS point_index
        FROM (SELECT *, doc -> '$.point[*]' AS points FROM responses)
    )
),
decoded AS (
    SELECT *, coalesce((first_value ->> value_field)::DOUBLE, 0) AS value
    FROM elements JOIN metric_feeds USING (source_id)
    WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND first_value IS NOT NULL
),
landed AS (SELECT subject_id, data_type, extracted_at, start_time, end_time, value FROM decoded)"""

CATALOGS = f"""listings AS (
    SELECT listing_id, subject_id, {utc("listed_at")} AS listed_at, doc -> '$.dataSource[*]' AS sources,
           row_number() OVER (PARTITION BY subject_id ORDER BY listed_at DESC, listing_id DESC) = 1 AS is_newest
    FROM (SELECT *, {_BODY_AS_JSON_OBJECT} AS doc FROM source_catalogs)
    WHERE json_exists(doc, '$.dataSource')
),
entries AS (
    SELECT listing_id, entry_index, subject_id, listed_at, is_newest, entry ->> 'dataStreamId' AS source_id,
           entry ->> '$.dataType.name' AS type_name, entry ->> '$.device.uid' AS device_uid
    FROM (SELECT *, unnest(sources) AS entry, (generate_subscripts(sources, 1) - 1)::INT AS entry_index FROM listings)
)"""

PLANNED_REQUESTS = f"""requests AS (
    SELECT request_id, subject_id, {utc("requested_at")} AS requested_at, full_refresh,
           {_day("start_date")} AS first_day, {_day("end_date")} AS end_day,
           coalesce(data_types, ['steps', 'heart_rate', 'sleep']) AS metrics
    FROM run_requests
),
planned AS (
    SELECT *, CASE WHEN first_day IS NULL OR end_day IS NULL THEN 'bad_date'
                   WHEN first_day >= end_day THEN 'empty_range'
                   WHEN source_id IS NULL THEN 'no_metric' ELSE 'ok' END AS status
    FROM requests LEFT JOIN metric_feeds ON first_day < end_day AND list_contains(metrics, data_type)
)"""

REQUEST_RANGES = f"""
WITH {PLANNED_REQUESTS}
SELECT request_id, source_id, subject_id, status, data_type,
       if(status = 'ok', epoch_ns(first_day), NULL) AS start_nanos,
       if(status = 'ok', epoch_ns(end_day), NULL) AS end_nanos,
       start_nanos || '-' || end_nanos AS range_id
FROM planned
"""

LISTED_FEEDS = f"WITH {CATALOGS} SELECT * EXCLUDE (is_newest) FROM entries"

POINTS_BY_DEVICE = f"""
WITH {LAYERS}
SELECT subject_id, data_type, count(*) AS points, model_code, maker, model_name, device_kind
FROM staged LEFT JOIN subjects USING (subject_id) LEFT JOIN device_models USING (model_code)
GROUP BY ALL
"""

ARCHIVED_STEPS_AND_SLEEP = f"""
WITH {RAW}
SELECT *, strftime(start_time, '%Y-%m') AS file_month
FROM raw
WHERE data_type IN ('steps', 'sleep') AND start_time >= '2026-01-15' AND start_time < '2026-03-29'
"""
