"""DuckDB SQL reference implementations of this package's queries, used in tests to verify the Spark jobs."""

from pulselake.operators.sql import LAYERS, METRIC_VALUE, RAW
from pulselake.sources.sql import CATALOGS, RESPONSES

_RECENT_CTE = """recent AS (
    FROM elements
    WHERE start_time < (SELECT max(extracted_at) FROM responses)
      AND start_time >= (SELECT max(extracted_at) - INTERVAL 14 DAY FROM responses)
)"""

_HEART_RATE_ENTRIES = "FROM entries WHERE source_id IS NOT NULL AND contains(lower(type_name), 'heart_rate')"

_VERSIONS_CTE = f"{RAW}, versions AS (FROM raw WHERE start_time IS NOT NULL)"

# This query and LATEST_POINTS omit the point's JSON string because each engine formats it differently.
HEART_RATE_DIAGNOSIS = f"""
WITH {RESPONSES}, {CATALOGS}, {_RECENT_CTE},
loaded AS (SELECT source_id FROM metric_feeds WHERE data_type = 'heart_rate'),
offered AS (SELECT subject_id, count(DISTINCT source_id) AS feeds {_HEART_RATE_ENTRIES} AND is_newest GROUP BY ALL),
answers AS (
    SELECT subject_id, last(failed ORDER BY extracted_at, response_id) AS failed
    FROM responses JOIN loaded USING (source_id) GROUP BY ALL
),
found AS (
    SELECT subject_id, count(DISTINCT start_nanos) AS points,
           last(start_nanos ORDER BY extracted_at, response_id, point_index) AS latest_start_nanos
    FROM recent JOIN loaded USING (source_id) GROUP BY ALL
)
SELECT subject_id, coalesce(feeds, 0) AS heart_rate_feeds,
       CASE WHEN failed IS NULL THEN 'no_response' WHEN failed THEN 'error'
            WHEN points IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(points, 0) AS points, latest_start_nanos
FROM (SELECT subject_id FROM source_catalogs UNION SELECT subject_id FROM responses)
LEFT JOIN offered USING (subject_id) LEFT JOIN answers USING (subject_id) LEFT JOIN found USING (subject_id)
"""

LATEST_POINTS = f"""
WITH {RESPONSES}
SELECT DISTINCT ON (subject_id, source_id) subject_id, source_id, response_id, point_index, start_time,
       (first_value ->> 'intVal')::BIGINT AS int_value, (first_value ->> 'fpVal')::DOUBLE AS fp_value
FROM elements WHERE start_nanos IS NOT NULL
ORDER BY start_nanos DESC, extracted_at DESC, response_id DESC, point_index DESC
"""

RECENT_POINT_COUNTS = f"""
WITH {RESPONSES}, {_RECENT_CTE},
counts AS (SELECT response_id, count(*) AS found FROM recent WHERE is_original GROUP BY ALL)
SELECT subject_id, source_id, count(*) AS responses, count(*) FILTER (failed) AS failed_responses,
       coalesce(sum(found), 0)::BIGINT AS points, points = 0 AS is_empty
FROM responses LEFT JOIN counts USING (response_id) WHERE is_original GROUP BY subject_id, source_id
"""

TOP_ORIGINS = f"""
WITH {RESPONSES},
origins AS (
    SELECT point ->> 'originDataSourceId' AS origin_id, count(*) AS points, count(DISTINCT subject_id) AS subjects
    FROM elements WHERE is_original GROUP BY ALL
)
SELECT origin_id, (row_number() OVER (ORDER BY points DESC, origin_id))::INT AS place, points, subjects
FROM origins WHERE origin_id IS NOT NULL QUALIFY place <= 10
"""

KEY_PROFILE = f"""
WITH {RESPONSES},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_id, object_level) AS objects
    FROM (
        SELECT source_id, 'response' AS object_level, doc FROM responses WHERE is_original AND doc IS NOT NULL
        UNION ALL SELECT source_id, 'point', point FROM elements WHERE is_original
        UNION ALL SELECT source_id, 'value', unnest(point -> '$.value[*]') FROM elements WHERE is_original
    )
)
SELECT source_id, object_level, key_name, count(*) AS objects_with_key, objects
FROM (SELECT *, unnest(json_keys(doc)) AS key_name FROM objects) GROUP BY ALL
"""

DELETED_UPSTREAM = f"""
WITH {LAYERS}, {RESPONSES},
checks AS (
    SELECT p.*, response_id, r.extracted_at AS checked_at
    FROM responses r JOIN metric_feeds USING (source_id) JOIN staged p USING (subject_id, data_type)
    WHERE NOT failed AND r.extracted_at > p.extracted_at AND start_time >= range_start AND start_time < range_end
    QUALIFY r.extracted_at = max(r.extracted_at) OVER (PARTITION BY p.subject_id, p.data_type, start_time)
)
SELECT c.subject_id, data_type, start_time, value, c.extracted_at, checked_at
FROM checks c LEFT JOIN elements USING (response_id, start_time)
GROUP BY ALL HAVING count(point_index) = 0
"""

UNANSWERED_RANGES = f"""
WITH {RESPONSES},
lost AS (
    SELECT subject_id, source_id, day::DATE AS day, max(extracted_at) AS tried_at
    FROM (SELECT * EXCLUDE (doc), unnest(range(range_start, range_end, INTERVAL 1 DAY)) AS day FROM responses)
    GROUP BY ALL HAVING bool_and(failed)
),
openers AS (
    FROM lost l
    WHERE NOT EXISTS (FROM lost WHERE subject_id = l.subject_id AND source_id = l.source_id AND day = l.day - 1)
)
SELECT l.subject_id, l.source_id, o.day AS start_date, max(l.day) + 1 AS end_date, max(l.tried_at) AS last_tried_at
FROM lost l ASOF JOIN openers o ON l.subject_id = o.subject_id AND l.source_id = o.source_id AND l.day >= o.day
GROUP BY ALL
"""

OFFERED_HEART_RATE_FEEDS = f"""
WITH {CATALOGS}
SELECT *, source_id IN (SELECT source_id FROM metric_feeds) AS is_loaded
FROM (
    SELECT subject_id, source_id, min(listed_at) AS first_listed, max(listed_at) AS last_listed,
           bool_or(is_newest) AS still_listed
    {_HEART_RATE_ENTRIES} GROUP BY ALL
)
"""

DEVICE_GROUPS = f"""
WITH RECURSIVE {CATALOGS},
uses AS (SELECT DISTINCT subject_id, device_uid FROM entries WHERE device_uid != ''),
links AS (SELECT DISTINCT a.subject_id AS other, b.subject_id AS next FROM uses a JOIN uses b USING (device_uid)),
reachable AS (
    SELECT subject_id, subject_id AS other FROM source_catalogs
    UNION SELECT subject_id, next FROM reachable JOIN links USING (other)
)
SELECT subject_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""

CONFLICTS = f"""
WITH {_VERSIONS_CTE},
newest AS (FROM versions QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY subject_id, data_type, start_time))
SELECT subject_id, data_type, start_time, extracted_at, count(*) AS tied_rows,
       count(DISTINCT (end_time, value)) AS variants, max(end_time) AS kept_end_time,
       last(value ORDER BY end_time NULLS FIRST, value NULLS FIRST) AS kept_value
FROM newest GROUP BY ALL HAVING variants > 1
"""

VERSION_HISTORY = f"""
WITH {_VERSIONS_CTE},
extractions AS (
    SELECT DISTINCT ON (subject_id, data_type, start_time, extracted_at) * FROM versions
    ORDER BY end_time DESC NULLS LAST, value DESC NULLS LAST
),
marked AS (
    SELECT *, row_number() OVER point = 1 OR end_time IS DISTINCT FROM lag(end_time) OVER point
              OR value IS DISTINCT FROM lag(value) OVER point AS is_new
    FROM extractions WINDOW point AS (PARTITION BY subject_id, data_type, start_time ORDER BY extracted_at)
),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER point)::INT AS version_no, lead(extracted_at) OVER point AS next_extraction
    FROM marked WINDOW point AS (PARTITION BY subject_id, data_type, start_time ORDER BY extracted_at)
)
SELECT subject_id, data_type, start_time, version_no, end_time, value, min(extracted_at) AS valid_from,
       last(next_extraction ORDER BY extracted_at) AS valid_to, count(*) AS extractions
FROM numbered GROUP BY ALL
"""

RESTATEMENTS = f"""
WITH {_VERSIONS_CTE},
dated AS (SELECT *, start_time::DATE AS date, date_sub('minute', start_time, end_time) AS minutes FROM versions),
moments AS (SELECT DISTINCT subject_id, date, data_type, extracted_at AS moment FROM dated),
known AS (
    SELECT DISTINCT ON (subject_id, data_type, start_time, moment) *
    FROM moments JOIN dated USING (subject_id, date, data_type) WHERE extracted_at <= moment
    ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST
)
SELECT subject_id, date, data_type, moment AS extracted_at, count(*) AS points, {METRIC_VALUE} AS metric_value
FROM known GROUP BY subject_id, date, data_type, moment
"""

OVERLAPS = f"""
WITH {LAYERS}, spans AS (FROM staged WHERE end_time > start_time)
SELECT subject_id, data_type, p.start_time, p.end_time, p.value, max(e.end_time) AS covered_until,
       date_sub('microsecond', p.start_time, least(p.end_time, covered_until)) / 1e6 AS overlap_seconds
FROM spans p JOIN spans e USING (subject_id, data_type)
WHERE e.start_time < p.start_time AND e.end_time > p.start_time
GROUP BY subject_id, data_type, p.start_time, p.end_time, p.value
"""

SYNC_LAG = f"""
WITH {_VERSIONS_CTE},
lags AS (
    SELECT subject_id, data_type, date_sub('microsecond', start_time, min(extracted_at)) / 3.6e9 AS hours
    FROM versions GROUP BY subject_id, data_type, start_time
)
SELECT coalesce(device_kind, 'unknown') AS device_kind, data_type, count(*) AS points,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours,
       count(*) FILTER (hours > 72) AS over_3_days
FROM lags LEFT JOIN subjects USING (subject_id) LEFT JOIN device_models USING (model_code)
GROUP BY ALL
"""

LOOKBACK_YIELD = f"""
WITH {LAYERS},
delays AS (
    SELECT data_type, (subject_id, start_time) AS point, r.extracted_at::DATE - date AS delay,
           r.end_time IS NOT DISTINCT FROM s.end_time AND r.value IS NOT DISTINCT FROM s.value AS is_final,
           unnest(range(1, 15))::INT AS lookback_days
    FROM staged s JOIN raw r USING (subject_id, data_type, start_time)
)
SELECT data_type, lookback_days, count(DISTINCT point) AS points,
       count(DISTINCT point) FILTER (delay <= lookback_days) AS caught,
       count(DISTINCT point) FILTER (delay <= lookback_days AND is_final) AS settled, caught / points AS caught_share
FROM delays GROUP BY data_type, lookback_days
"""

GAPS = f"""
WITH {RAW},
present AS (
    SELECT DISTINCT subject_id, data_type, start_time::DATE AS date FROM raw
    WHERE data_type IN ('steps', 'heart_rate', 'sleep') AND start_time >= '2026-02-09' AND start_time < '2026-04-01'
)
SELECT p.subject_id, p.data_type, p.date + 1 AS gap_start, coalesce(n.date, '2026-04-01') AS gap_end,
       (gap_end - gap_start)::INT AS missing_days
FROM present p ASOF LEFT JOIN present n ON p.subject_id = n.subject_id AND p.data_type = n.data_type AND p.date < n.date
WHERE missing_days > 0
"""

HEAVY_SUBJECTS = """
SELECT subject_id, count(*) AS estimated_rows FROM raw_points
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM raw_points)
"""

POINT_LINEAGE = f"""
WITH {RESPONSES}
SELECT subject_id, data_type, start_time, value, extracted_at, response_id, point_index,
       point ->> 'originDataSourceId' AS origin, count(DISTINCT response_id) OVER versions AS deliveries,
       coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(point)
           IF name NOT IN ('startTimeNanos', 'endTimeNanos', 'originDataSourceId', 'value')
       ]), ','), '') AS extra_keys
FROM decoded WINDOW versions AS (PARTITION BY subject_id, data_type, start_time)
QUALIFY 1 = row_number() OVER (
    versions ORDER BY extracted_at DESC, end_time DESC, value DESC, response_id DESC, point_index DESC
)
"""
