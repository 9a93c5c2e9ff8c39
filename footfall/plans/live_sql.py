"""DuckDB SQL for the final results of the jobs in `live`."""

from footfall.plans import shared_sql as sql

PARK_OCCUPANCY = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.HEADCOUNTS}
SELECT coalesce(sum(current_visitors), 0)::BIGINT AS current_visitors FROM headcounts"""

PARK_ACTIVE_VISITORS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
latest AS (
    SELECT action FROM located WHERE user_id IS NOT NULL AND action IN ('in', 'out')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT {sql.IN_COUNT} AS active_visitors, {sql.IN_COUNT} > 150 AS over_threshold FROM latest"""

OCCUPANCY_FROM_START_POSITION = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
marked AS (SELECT *, arrived_at >= TIMESTAMP '2025-09-27 05:00:00' AS is_seen FROM located)
SELECT area_id, count(*) FILTER (is_seen) AS seen_rows, coalesce(sum(step) FILTER (is_seen), 0)::BIGINT AS seen_net,
       greatest(0, seen_net) AS current_visitors, greatest(0, sum(step))::BIGINT AS replay_visitors,
       current_visitors - replay_visitors AS error
FROM marked GROUP BY area_id"""

PARK_TRAFFIC_PER_MINUTE = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}
SELECT window_end, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count FROM located GROUP BY ALL"""

INFLOW_SURGE_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
windows AS (
    SELECT area_id, window_end + to_minutes(later) AS window_end, {sql.IN_COUNT} AS in_count,
           {sql.OUT_COUNT} AS out_count
    FROM (SELECT *, unnest(range(5)) AS later FROM located) GROUP BY 1, 2
)
SELECT windows.*, comfort_threshold FROM windows JOIN area_thresholds USING (area_id)
WHERE in_count > 0 AND in_count - out_count > comfort_threshold"""

VISIT_SESSIONS_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
marked AS (
    SELECT *, event_time > lag(event_time)
        OVER (PARTITION BY user_id ORDER BY event_time, event_id) + INTERVAL 2 HOUR AS is_new
    FROM located WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit FROM marked
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       date_sub('minute', visit_start, visit_end) AS duration_minutes, count(*) AS scans,
       count(DISTINCT area_id) AS areas,
       first(area_id ORDER BY event_time, event_id) AS first_area,
       last(area_id ORDER BY event_time, event_id) AS last_area
FROM numbered GROUP BY user_id, visit"""

TRAFFIC_LATE_DROP_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
judged AS (SELECT *, coalesce({sql.PRECEDING_MAX_EVENT_TIME} >= window_end + INTERVAL 5 SECOND, false) AS is_dropped FROM located)
SELECT area_id, window_end, count(*) FILTER (action = 'in' AND NOT is_dropped) AS in_count,
       count(*) FILTER (action = 'out' AND NOT is_dropped) AS out_count, count(*) FILTER (is_dropped) AS dropped_rows
FROM judged GROUP BY ALL"""

STAYS_LATE_DROP_STREAM = f"""
WITH scans AS (
    SELECT * FROM visitor_events WHERE area_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY coalesce({sql.PRECEDING_MAX_EVENT_TIME} < event_time + INTERVAL 5 SECOND, true)
), {sql.STAYS}
SELECT * FROM stays"""

EVENT_DEDUP_STREAM = """
SELECT event_id, event_time, area_id, action, user_id, arrived_at FROM visitor_events
WHERE area_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time, area_id, action, user_id ORDER BY arrived_at, event_id) = 1"""

CURRENT_ALERT_CHANGELOG = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
running AS (
    SELECT *, greatest(0, sum(step)
        OVER (PARTITION BY area_id ORDER BY arrived_at, event_id))::BIGINT AS current_visitors
    FROM located
),
judged AS (SELECT *, {sql.LEVEL} AS level FROM running LEFT JOIN area_thresholds USING (area_id)),
compared AS (
    SELECT *, lag(level, 1, 'normal') OVER area AS was, lag(current_visitors, 1, 0) OVER area AS previous_visitors
    FROM judged WINDOW area AS (PARTITION BY area_id ORDER BY arrived_at, event_id)
)
SELECT event_id, area_id,
       CASE WHEN was = 'normal' AND level <> 'normal' THEN 'insert' WHEN was <> 'normal' AND level
           = 'normal' THEN 'delete'
            WHEN level <> 'normal' AND current_visitors <> previous_visitors THEN 'update' END AS op,
       current_visitors, level AS alert_level
FROM compared WHERE op IS NOT NULL"""

STEADY_ALERTS_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.RUNNING_HEADCOUNTS},
zones AS (
    SELECT *, CASE WHEN current_visitors > {sql.WARNING_THRESHOLD} THEN true
                   WHEN current_visitors <= coalesce(comfort_threshold, {sql.WARNING_THRESHOLD}) THEN false END AS verdict
    FROM running LEFT JOIN area_thresholds USING (area_id)
),
states AS (
    SELECT *, coalesce(last_value(verdict IGNORE NULLS)
        OVER (PARTITION BY area_id ORDER BY event_time, event_id), false) AS raised
    FROM zones
)
SELECT event_id, area_id, event_time, current_visitors, raised FROM states
QUALIFY raised <> lag(raised, 1, false) OVER (PARTITION BY area_id ORDER BY event_time, event_id)"""

OVERSTAY_ALERTS_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
followed AS (
    SELECT *, event_time + INTERVAL 3 HOUR AS deadline, max(event_time) OVER () AS newest,
           lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS next_time
    FROM located WHERE user_id IS NOT NULL
)
SELECT event_id, user_id, area_id, event_time AS entry_time, deadline FROM followed
WHERE action = 'in' AND (next_time IS NULL OR next_time > deadline) AND deadline < newest"""

TRENDING_ROUTES_STREAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.MOVES},
hourly AS (
    SELECT date_trunc('hour', route_time) AS hour_start, from_area, to_area, count(*) AS trips FROM moves GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY trips DESC, from_area, to_area)::INT AS position,
       from_area, to_area, trips
FROM hourly QUALIFY position <= 3"""
