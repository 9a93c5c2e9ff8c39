"""DuckDB SQL for the queries in `alerts`."""

from footfall.plans import shared_sql as sql

AREA_CURRENT_ALERT = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.CURRENT_LEVELS}
SELECT area_id, (SELECT max(event_time) FROM located) AS last_alert_time, current_visitors,
       {sql.LABEL} AS alert_level, {sql.MESSAGE} AS alert_message
FROM present WHERE level <> 'normal'"""

ALERT_LOG = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.LEVELS} SELECT event_id, {sql.ALERT_LOG_COLUMNS} FROM levels WHERE level <> previous_level"""

ALERT_LOG_CHANGING_THRESHOLDS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.RUNNING_HEADCOUNTS},
edits AS (
    SELECT * FROM threshold_changes
    QUALIFY row_number() OVER (PARTITION BY area_id, changed_at ORDER BY change_id DESC) = 1
),
in_force AS (
    SELECT r.*,
           CASE WHEN e.change_id IS NULL THEN t.warning_threshold
               WHEN NOT is_delete THEN e.warning_threshold END AS warning_threshold,
           CASE WHEN e.change_id IS NULL THEN t.alert_threshold
               WHEN NOT is_delete THEN e.alert_threshold END AS alert_threshold
    FROM running r ASOF LEFT JOIN edits e ON e.area_id = r.area_id AND r.event_time >= e.changed_at
    LEFT JOIN area_thresholds t ON t.area_id = r.area_id
),
judged AS (SELECT *, {sql.LEVEL} AS level FROM in_force)
SELECT event_id, event_time AS alert_time, area_id, current_visitors, level AS alert_level,
       {sql.WARNING_THRESHOLD} AS warning_threshold, {sql.ALERT_THRESHOLD} AS alert_threshold
FROM judged QUALIFY level <> lag(level, 1, 'normal') OVER (PARTITION BY area_id ORDER BY event_time, event_id)"""

ALERT_EPISODES = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.LEVELS},
numbered AS (
    SELECT *, count(*) FILTER (previous_level = 'normal')
        OVER (PARTITION BY area_id ORDER BY event_time, event_id) AS episode
    FROM levels WHERE level <> 'normal'
)
SELECT area_id, episode, min(event_time) AS start_time, last(next_time ORDER BY event_time, event_id) AS end_time,
       max(current_visitors) AS peak_visitors, min(event_time) FILTER (level = 'red') AS first_red_time
FROM numbered GROUP BY ALL"""

TIME_IN_ALERT_LEVEL = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.LEVELS},
periods AS (
    SELECT *, coalesce(next_time, (SELECT max(event_time) FROM located)) AS until FROM levels WHERE level <> 'normal'
),
days AS (SELECT *, unnest(generate_series(event_date, until::DATE, INTERVAL 1 DAY)) AS day FROM periods),
pieces AS (
    SELECT *, date_sub('microsecond', greatest(event_time, day), least(until, day + INTERVAL 1 DAY)) AS micros FROM days
)
SELECT area_id, day::DATE AS alert_date, coalesce(sum(micros) FILTER (level = 'yellow'), 0) / 1e6 AS yellow_seconds,
       coalesce(sum(micros) FILTER (level = 'red'), 0) / 1e6 AS red_seconds
FROM pieces WHERE micros > 0 GROUP BY ALL"""

PARK_ALERT_LOG = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.RUNNING_HEADCOUNTS},
shifts AS (
    SELECT *, current_visitors - lag(current_visitors, 1, 0)
        OVER (PARTITION BY area_id ORDER BY event_time, event_id) AS shift
    FROM running
),
totals AS (
    SELECT event_id, event_time, sum(shift) OVER (ORDER BY event_time, event_id)::BIGINT AS current_visitors,
           unnest((SELECT list(plan_id) FROM park_thresholds)) AS plan_id
    FROM shifts
),
judged AS (SELECT *, {sql.LEVEL} AS level FROM totals JOIN park_thresholds USING (plan_id))
SELECT plan_id, event_id, event_time AS alert_time, current_visitors, level AS alert_level FROM judged
QUALIFY level <> lag(level, 1, 'normal') OVER (PARTITION BY plan_id ORDER BY event_time, event_id)"""

CONGESTION_INFLOW_SOURCES = f"""
WITH scans AS (SELECT * FROM visitor_events WHERE area_id IS NOT NULL), {sql.RUNNING_HEADCOUNTS}, {sql.MOVES},
onsets AS (
    SELECT area_id, event_time FROM running LEFT JOIN area_thresholds USING (area_id)
    QUALIFY current_visitors > {sql.WARNING_THRESHOLD}
        AND lag(current_visitors, 1, 0) OVER (PARTITION BY area_id ORDER BY event_time, event_id) <= {sql.WARNING_THRESHOLD}
)
SELECT to_area AS area_id, from_area, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY to_area) AS share
FROM moves ASOF JOIN onsets ON onsets.area_id = to_area AND route_time <= onsets.event_time
WHERE onsets.event_time <= route_time + INTERVAL 15 MINUTE GROUP BY to_area, from_area"""

VISITOR_RED_EXPOSURE = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.LEVELS}, {sql.STAYS},
turns AS (
    SELECT area_id, level, event_time AS since,
           lead(event_time, 1, TIMESTAMP '9999-01-01')
               OVER (PARTITION BY area_id ORDER BY event_time, event_id) AS until
    FROM levels WHERE level <> previous_level
),
exposures AS (
    SELECT user_id, entry_event_id,
           sum(date_sub('microsecond', greatest(since, entry_time), least(until, exit_time))) AS micros
    FROM stays JOIN turns ON turns.area_id = stays.area_id AND level = 'red' AND since < exit_time
        AND until > entry_time
    GROUP BY ALL
)
SELECT user_id, count(*) AS exposed_stays, sum(micros) / 1e6 AS red_seconds
FROM exposures WHERE micros > 0 GROUP BY ALL"""

STAY_BY_CROWDING_LEVEL = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.LEVELS}, {sql.STAYS}
SELECT stays.area_id, level AS entry_level, count(*) AS stays, avg(duration_minutes) AS avg_minutes
FROM stays JOIN levels ON event_id = entry_event_id GROUP BY ALL"""
