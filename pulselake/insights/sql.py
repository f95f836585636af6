"""DuckDB reference queries that the tests use to validate this package's Spark jobs."""

from pulselake.operators.sql import LAYERS, METRIC_VALUE

_BASE_CTES = f"""WITH {LAYERS},
daily_steps AS (SELECT subject_id, date, metric_value AS steps FROM daily WHERE data_type = 'steps'),
sleep AS (SELECT *, coalesce(sleep_stage, 'unknown') AS stage FROM staged WHERE data_type = 'sleep'),
segments AS (FROM sleep WHERE end_time > start_time),
pulses AS (FROM staged WHERE data_type = 'heart_rate' AND value > 0)"""


def _build_stage_hours_sql(*stages: str) -> str:
    return ", ".join(
        f"coalesce(sum(minutes) FILTER (stage = '{stage}'), 0) / 60 AS {stage}_hours"
        for stage in stages
    )


def _build_disjoint_intervals_sql(source_cte: str) -> str:
    return f"""pieces AS (
    SELECT subject_id, edge,
           date_sub('microsecond', edge, lead(edge) OVER (PARTITION BY subject_id ORDER BY edge)) AS micros
    FROM (SELECT DISTINCT subject_id, unnest([start_time, end_time]) AS edge FROM {source_cte})
),
owned AS (
    SELECT DISTINCT ON (subject_id, edge) * FROM pieces JOIN {source_cte} USING (subject_id)
    WHERE start_time <= edge AND edge < end_time ORDER BY start_time DESC
)"""


def _build_net_steps_sql(child_cte: str) -> str:
    return f"""
    SELECT subject_id, start_time, depth, greatest(own - coalesce(inside, 0), 0) AS own
    FROM shared LEFT JOIN (
        SELECT subject_id, parent AS start_time, sum(own) AS inside
        FROM {child_cte} JOIN parents USING (subject_id, start_time) GROUP BY subject_id, parent
    ) USING (subject_id, start_time)"""


MARCH_OVERVIEW = f"""{_BASE_CTES}
SELECT subject_id, date, sum(value) FILTER (data_type = 'steps') AS steps,
       sum(minutes) FILTER (data_type = 'sleep') / 60 AS sleep_hours,
       avg(value) FILTER (data_type = 'heart_rate') AS avg_bpm
FROM staged
WHERE data_type IN ('steps', 'sleep', 'heart_rate') AND date BETWEEN '2026-03-02' AND '2026-03-31'
GROUP BY ALL
"""

ROLLING_MEANS = f"""{_BASE_CTES}
SELECT subject_id, d.date, data_type, d.metric_value, avg(o.metric_value) FILTER (d.date - o.date < 7) AS mean_7d,
       avg(o.metric_value) AS mean_28d, count(o.metric_value) AS days_28d
FROM daily d JOIN daily o USING (subject_id, data_type)
WHERE d.date - o.date BETWEEN 0 AND 27
GROUP BY ALL
"""

MONTHLY_FIGURES = f"""{_BASE_CTES},
months AS (
    SELECT subject_id, date_trunc('month', date)::DATE AS month_start, data_type, count(*) AS days,
           avg(metric_value) AS mean_daily, min(metric_value) AS min_daily, max(metric_value) AS max_daily
    FROM daily WHERE metric_value IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.mean_daily AS previous_mean
FROM months m LEFT JOIN months p
  ON p.subject_id = m.subject_id AND p.data_type = m.data_type AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

STEPS_AGAINST_SLEEP = f"""{_BASE_CTES}
SELECT subject_id, (z.date - s.date)::INT AS lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT steps) > 1 AND count(DISTINCT metric_value) > 1
            THEN corr(steps, metric_value) END AS correlation
FROM daily_steps s JOIN daily z USING (subject_id)
WHERE data_type = 'sleep' AND z.date - s.date BETWEEN 0 AND 2 AND steps IS NOT NULL AND metric_value IS NOT NULL
GROUP BY ALL HAVING pairs >= 7
"""

GOAL_PROGRESS = f"{_BASE_CTES} SELECT *, steps / 10000 AS goal_ratio, steps >= 10000 AS met FROM daily_steps"

GOAL_STREAKS = f"""{_BASE_CTES},
met AS (FROM daily_steps WHERE steps >= 10000),
openers AS (FROM met m WHERE NOT EXISTS (FROM met WHERE subject_id = m.subject_id AND date = m.date - 1))
SELECT m.subject_id, o.date AS first_date, max(m.date) AS last_date, count(*) AS days, sum(m.steps) AS total_steps
FROM met m ASOF JOIN openers o ON m.subject_id = o.subject_id AND m.date >= o.date
GROUP BY ALL
"""

DAY_LEVELS = f"""{_BASE_CTES}
SELECT *, CASE WHEN steps >= 10000 THEN 'active' WHEN steps >= 5000 THEN 'moderate'
               WHEN steps IS NOT NULL THEN 'sedentary' END AS activity_level
FROM daily_steps
"""

WEEKLY_RANKS = f"""{_BASE_CTES}
SELECT subject_id, week_start, metric_value AS steps,
       rank() OVER (PARTITION BY week_start ORDER BY metric_value DESC) AS place,
       cume_dist() OVER (PARTITION BY week_start ORDER BY metric_value) AS share_at_or_below
FROM weekly WHERE data_type = 'steps' AND metric_value IS NOT NULL
"""

STAGE_TIMELINE = f"""{_BASE_CTES}
SELECT subject_id, date, {_build_stage_hours_sql("awake", "sleep", "out_of_bed", "light", "deep", "rem", "unknown")}
FROM sleep GROUP BY subject_id, date
"""

STAGE_SHARES = f"""{_BASE_CTES}
SELECT subject_id, stage AS sleep_stage, minutes / 60 AS hours,
       minutes / nullif(sum(minutes) OVER (PARTITION BY subject_id), 0) AS share
FROM (SELECT subject_id, stage, coalesce(sum(minutes), 0) AS minutes FROM sleep GROUP BY ALL)
"""

DEEP_TO_REM = f"""{_BASE_CTES}
SELECT subject_id, date, {_build_stage_hours_sql("deep", "rem")}, deep_hours / nullif(rem_hours, 0) AS ratio
FROM sleep GROUP BY subject_id, date
"""

NIGHTS = f"""{_BASE_CTES},
openers AS (
    SELECT subject_id, start_time AS night_start FROM segments s
    WHERE NOT EXISTS (
        FROM segments WHERE subject_id = s.subject_id AND start_time < s.start_time
                        AND end_time + INTERVAL 60 MINUTE >= s.start_time
    )
)
SELECT s.subject_id, night_start, max(end_time) AS night_end, count(*) AS segments,
       count(*) FILTER (value = 1) AS awakenings, {_build_stage_hours_sql("deep", "rem")}
FROM segments s ASOF JOIN openers o ON s.subject_id = o.subject_id AND start_time >= night_start
GROUP BY s.subject_id, night_start
"""

HOURS_WITHOUT_OVERLAP = f"""{_BASE_CTES}, {_build_disjoint_intervals_sql("segments")}
SELECT subject_id, date, stage AS sleep_stage, sum(micros) / 3.6e9 AS hours FROM owned GROUP BY ALL
"""

STEPS_COUNTED_ONCE = f"""{_BASE_CTES},
counted AS (FROM staged WHERE data_type = 'steps' AND value IS NOT NULL),
spans AS (
    SELECT subject_id, start_time, greatest(end_time, start_time + INTERVAL 1 MICROSECOND) AS end_time, value
    FROM counted WHERE value > 0
),
enclosures AS (
    SELECT subject_id, s.start_time, o.start_time AS outer_start
    FROM spans s JOIN spans o USING (subject_id) WHERE o.start_time < s.start_time AND s.end_time <= o.end_time
),
depths AS (
    SELECT e.subject_id, e.start_time, 1 + (count(o.outer_start) > 0)::INT AS depth
    FROM enclosures e LEFT JOIN enclosures o ON o.subject_id = e.subject_id AND o.start_time = e.outer_start
    GROUP BY ALL
),
layered AS (SELECT spans.*, coalesce(depth, 0) AS depth FROM spans LEFT JOIN depths USING (subject_id, start_time)),
pieces AS (
    SELECT *, date_sub('microsecond', edge, lead(edge) OVER (PARTITION BY subject_id, depth ORDER BY edge)) AS micros
    FROM (SELECT DISTINCT subject_id, depth, unnest([start_time, end_time]) AS edge FROM layered)
),
shared AS (
    SELECT subject_id, start_time, depth, sum(value * micros / date_sub('microsecond', start_time, end_time)) AS own
    FROM (
        SELECT DISTINCT ON (subject_id, depth, edge) * FROM pieces JOIN layered USING (subject_id, depth)
        WHERE start_time <= edge AND edge < end_time ORDER BY start_time DESC
    )
    GROUP BY ALL
),
parents AS (
    SELECT e.subject_id, e.start_time, max(outer_start) AS parent
    FROM enclosures e JOIN layered o ON o.subject_id = e.subject_id AND o.start_time = outer_start
    WHERE o.depth < 2 GROUP BY e.subject_id, e.start_time, o.depth
),
enclosed AS (FROM ({_build_net_steps_sql("shared")}) WHERE depth > 0),
added AS ({_build_net_steps_sql("enclosed")})
SELECT subject_id, date, sum(value) AS reported_steps, coalesce(sum(own), 0) AS steps
FROM counted LEFT JOIN added USING (subject_id, start_time) GROUP BY ALL
"""

NIGHT_EFFICIENCY = f"""{_BASE_CTES}, {_build_disjoint_intervals_sql("segments")}
SELECT subject_id, night_start, night_end,
       sum(if(value IN (2, 4, 5, 6), micros, 0)) / 3.6e9 AS asleep_hours,
       sum(if(value IN (1, 3), micros, 0)) / 3.6e9 AS awake_hours,
       asleep_hours * 3.6e9 / date_sub('microsecond', night_start, night_end) AS efficiency
FROM ({NIGHTS}) JOIN owned USING (subject_id) WHERE edge >= night_start AND edge < night_end
GROUP BY subject_id, night_start, night_end
"""

WALKS = f"""{_BASE_CTES},
timed AS (
    FROM staged
    WHERE data_type = 'steps' AND value > 0 AND end_time > start_time AND end_time < start_time + INTERVAL 3 HOUR
      AND value * 6e7 >= 30 * date_sub('microsecond', start_time, end_time)
),
{_build_disjoint_intervals_sql("timed")},
openers AS (
    SELECT subject_id, start_time AS walk_start FROM timed t
    WHERE NOT EXISTS (
        FROM timed WHERE subject_id = t.subject_id AND start_time < t.start_time
                     AND end_time + INTERVAL 5 MINUTE >= t.start_time
    )
)
SELECT o.subject_id, walk_start, max(end_time) AS walk_end,
       sum(value * micros / date_sub('microsecond', start_time, end_time)) AS steps,
       steps * 6e7 / date_sub('microsecond', walk_start, walk_end) AS steps_per_minute
FROM owned ASOF JOIN openers o ON owned.subject_id = o.subject_id AND edge >= walk_start
GROUP BY o.subject_id, walk_start HAVING walk_end >= walk_start + INTERVAL 10 MINUTE
"""

STAGE_TRANSITIONS = f"""{_BASE_CTES},
steps AS (
    SELECT subject_id, stage AS from_stage, lead(stage) OVER person AS to_stage FROM segments
    WINDOW person AS (PARTITION BY subject_id ORDER BY start_time)
    QUALIFY abs(date_sub('microsecond', end_time, lead(start_time) OVER person)) <= 60000000
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY subject_id, from_stage) AS probability
FROM (SELECT *, count(*) AS transitions FROM steps GROUP BY ALL)
"""

PULSE_BY_STAGE = f"""{_BASE_CTES}
SELECT subject_id, date, sleep_stage, avg(value) AS avg_bpm, count(*) AS samples
FROM (
    SELECT DISTINCT ON (subject_id, h.start_time) subject_id, s.date, s.sleep_stage, h.value
    FROM staged h JOIN sleep s USING (subject_id)
    WHERE h.data_type = 'heart_rate' AND h.value IS NOT NULL
      AND s.start_time <= h.start_time AND h.start_time < s.end_time
    ORDER BY s.start_time DESC
)
GROUP BY ALL
"""

_COVERING_SPANS_SQL = "FROM staged WHERE subject_id = h.subject_id AND start_time <= h.start_time AND end_time > h.start_time"

PULSE_BY_ACTIVITY = f"""{_BASE_CTES}
SELECT subject_id, date, activity_state, count(*) AS samples, avg(value) AS avg_bpm, max(value) AS max_bpm
FROM (
    SELECT *, CASE WHEN EXISTS ({_COVERING_SPANS_SQL} AND data_type = 'sleep') THEN 'in_bed'
                   WHEN EXISTS ({_COVERING_SPANS_SQL} AND data_type = 'steps' AND value > 0) THEN 'walking'
                   ELSE 'idle' END AS activity_state
    FROM pulses h
)
GROUP BY ALL
"""

PULSE_ON_GRID = f"""{_BASE_CTES},
pairs AS (
    SELECT subject_id, epoch_us(start_time) AS t0, value AS v0,
           epoch_us(lead(start_time) OVER person) AS t1, lead(value) OVER person AS v1
    FROM pulses WINDOW person AS (PARTITION BY subject_id ORDER BY start_time)
),
ticks AS (SELECT *, (t0 // 900000000 + unnest([1, 2, 3, 4, 5])) * 900000000 AS t FROM pairs)
SELECT subject_id, start_time AS grid_time, value AS bpm, false AS interpolated
FROM pulses WHERE start_time = time_bucket(INTERVAL 15 MINUTE, start_time)
UNION ALL
SELECT subject_id, make_timestamp(t), v0 + (v1 - v0) * (t - t0) / (t1 - t0), true
FROM ticks WHERE t < t1 AND t1 - t0 <= 3900000000
"""

ZONE_MINUTES = f"""{_BASE_CTES},
held AS (
    SELECT *, lead(start_time) OVER (PARTITION BY subject_id ORDER BY start_time) AS held_until
    FROM pulses QUALIFY held_until <= start_time + INTERVAL 65 MINUTE
),
split AS (
    SELECT subject_id, date, value, date_sub('microsecond', start_time, least(held_until, date + 1)) / 6e7 AS length
    FROM held
    UNION ALL SELECT subject_id, date + 1, value, date_sub('microsecond', date + 1, held_until) / 6e7 FROM held
)
SELECT subject_id, date, sum(length) AS worn_minutes, sum(value * length) / sum(length) AS weighted_bpm,
       sum(if(value < 70, length, 0)) AS resting_minutes,
       sum(if(value >= 70 AND value < 100, length, 0)) AS light_minutes,
       sum(if(value >= 100 AND value < 130, length, 0)) AS moderate_minutes,
       sum(if(value >= 130, length, 0)) AS vigorous_minutes
FROM split WHERE length > 0 GROUP BY ALL
"""

RESTING_TREND = f"""{_BASE_CTES},
resting AS (SELECT subject_id, date, quantile_cont(value, 0.1) AS resting_bpm FROM pulses GROUP BY ALL)
SELECT *, avg(resting_bpm) OVER (PARTITION BY subject_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING) AS trend_7d
FROM resting
"""

RESTING_ALERTS = f"""{_BASE_CTES},
resting AS (
    SELECT subject_id, date, list(value ORDER BY value)[(count(*) + 9) // 10] AS resting_bpm
    FROM pulses GROUP BY subject_id, date
)
SELECT subject_id, d.date, d.resting_bpm,
       list(o.resting_bpm ORDER BY o.resting_bpm)[(count(*) + 1) // 2] AS baseline_bpm, count(*) AS baseline_days
FROM resting d JOIN resting o USING (subject_id)
WHERE d.date - o.date BETWEEN 1 AND 28
GROUP BY subject_id, d.date, d.resting_bpm
HAVING baseline_days >= 7 AND round(d.resting_bpm - baseline_bpm, 6) >= 5
"""

AMOUNTS_SPLIT_AT_MIDNIGHT = f"""{_BASE_CTES},
parts AS (
    SELECT *, date_sub('microsecond', greatest(start_time, day), least(end_time, day + INTERVAL 1 DAY)) AS micros
    FROM (
        SELECT *, unnest(range(date::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS day
        FROM staged WHERE end_time > start_time
    )
)
SELECT subject_id, date, data_type, sum(amount) AS amount
FROM (
    SELECT subject_id, day::DATE AS date, data_type, micros / 3.6e9 AS amount FROM parts WHERE data_type = 'sleep'
    UNION ALL
    SELECT subject_id, day::DATE, data_type, value * (micros / date_sub('microsecond', start_time, end_time))
    FROM parts WHERE data_type = 'steps'
    UNION ALL
    SELECT subject_id, date, data_type, value FROM staged
    WHERE data_type = 'steps' AND coalesce(end_time <= start_time, true)
)
WHERE amount IS NOT NULL GROUP BY ALL
"""

# DuckDB's time zone list includes abbreviations and other names that are not in the IANA database.
_TIME_ZONES_CTE = """zones AS (
    SELECT subject_id, time_zone FROM subjects JOIN pg_timezone_names() ON name = time_zone
    WHERE name NOT LIKE 'SystemV/%'
      AND (length(name) != 3
           OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)"""

_LOCAL_TIME_CTES = f"""{_BASE_CTES}, {_TIME_ZONES_CTE},
local AS (
    SELECT *, coalesce(time_zone, 'UTC') AS zone_used, timezone(zone_used, timezone('UTC', start_time)) AS clock
    FROM staged LEFT JOIN zones USING (subject_id)
)"""

LOCAL_DAILY_REPORT = f"""{_LOCAL_TIME_CTES}
SELECT subject_id, clock::DATE AS local_date, data_type, zone_used, {METRIC_VALUE} AS metric_value
FROM local GROUP BY subject_id, local_date, data_type, zone_used
"""

TYPICAL_WEEK = f"""{_LOCAL_TIME_CTES}
SELECT subject_id, isodow(clock)::INT AS iso_weekday, hour(clock)::INT AS local_hour,
       coalesce(sum(value) FILTER (data_type = 'steps'), 0) AS steps,
       count(DISTINCT clock::DATE) FILTER (data_type = 'steps') AS step_days,
       avg(value) FILTER (data_type = 'heart_rate') AS avg_bpm
FROM local WHERE data_type IN ('steps', 'heart_rate') AND value > 0
GROUP BY subject_id, iso_weekday, local_hour
"""

SLEEP_REGULARITY = f"""
WITH {_TIME_ZONES_CTE},
middles AS (
    SELECT subject_id, coalesce(time_zone, 'UTC') AS zone_used,
           date_sub('microsecond', night_start, night_end) AS micros,
           timezone(zone_used, timezone('UTC', night_start + to_microseconds(micros // 2))) AS clock,
           2 * pi() * date_sub('microsecond', clock::DATE, clock) / 8.64e10 AS angle
    FROM ({NIGHTS}) LEFT JOIN zones USING (subject_id)
)
SELECT subject_id, zone_used, count(*) AS nights, avg(micros) / 3.6e9 AS mean_hours,
       (12 * atan2(sum(sin(angle)), sum(cos(angle))) / pi() + 24) % 24 AS midpoint_hour,
       sqrt(avg(sin(angle)) ^ 2 + avg(cos(angle)) ^ 2) AS regularity
FROM middles WHERE micros / 3.6e9 BETWEEN 3 AND 16 GROUP BY ALL
"""
