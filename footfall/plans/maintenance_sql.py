"""DuckDB reference SQL for the output tables of the jobs in `maintenance`."""

from footfall.plans import shared_sql as sql

RESULT_STORE_SETUP = """
SELECT area_id, comfort_threshold, warning_threshold, alert_threshold,
       CASE WHEN length(area_id) > 255 THEN 'id_too_long'
            WHEN comfort_threshold IS NULL OR warning_threshold IS NULL OR alert_threshold IS NULL THEN 'incomplete'
            WHEN comfort_threshold BETWEEN 0 AND warning_threshold AND warning_threshold <= alert_threshold THEN 'ok'
            ELSE 'unordered' END AS status
FROM area_thresholds"""

THRESHOLD_CHANGES_MERGE = """
WITH deciding AS (
    SELECT * FROM threshold_changes
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT area_id, comfort_threshold, warning_threshold, alert_threshold, changed_at FROM deciding WHERE NOT is_delete
UNION ALL
SELECT area_id, comfort_threshold, warning_threshold, alert_threshold, NULL
FROM area_thresholds ANTI JOIN deciding USING (area_id)"""

DASHBOARD_REFRESH = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.CURRENT_LEVELS},
aged AS (SELECT *, max(event_time) OVER () AS as_of FROM located),
earlier AS (
    SELECT area_id, as_of,
           greatest(0, sum(step) FILTER (event_time <= as_of - INTERVAL 1 HOUR))::BIGINT AS hour_ago_visitors
    FROM aged GROUP BY ALL
)
SELECT area_id, current_visitors, level,
       CASE WHEN alert_threshold > 0 THEN 100 * current_visitors / alert_threshold END AS percent,
       hour_ago_visitors, sum(current_visitors) OVER ()::BIGINT AS park_visitors, as_of
FROM present JOIN earlier USING (area_id)"""

STAY_DURATION_BACKFILL = (
    f"WITH {sql.ARCHIVE_SCANS}, {sql.STAYS} SELECT {sql.STAY_COLUMNS} FROM stays"
)

ROUTE_LOG_BACKFILL = (
    f"WITH {sql.ARCHIVE_SCANS}, {sql.MOVES} SELECT {sql.MOVE_COLUMNS} FROM moves"
)

STAY_DAILY_INCREMENTS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STAYS},
days AS (SELECT DISTINCT area_id, event_time::DATE AS event_date FROM neighbours),
closed AS (
    SELECT area_id, exit_time::DATE AS event_date, count(*) AS stays_closed,
           count(*) FILTER (entry_time::DATE < exit_time::DATE) AS from_earlier, sum(duration_minutes) AS minutes
    FROM stays GROUP BY 1, 2
),
overnight AS (
    SELECT * FROM neighbours WHERE action = 'in' AND (next_time IS NULL OR next_time::DATE > event_time::DATE)
)
SELECT area_id, event_date, coalesce(stays_closed, 0) AS stays_closed, coalesce(from_earlier, 0) AS closed_from_earlier,
       coalesce(minutes, 0)::BIGINT AS total_minutes,
       (SELECT count(*) FROM overnight o WHERE o.area_id = days.area_id AND o.event_time::DATE <= days.event_date
                                           AND (o.next_time IS NULL
                                               OR o.next_time::DATE > days.event_date)) AS open_at_end
FROM days LEFT JOIN closed USING (area_id, event_date)"""

LATE_SCAN_RESTATEMENT = """
WITH loads AS (
    SELECT load, lead(load) OVER (ORDER BY load) AS next_load
    FROM (SELECT DISTINCT arrived_at::DATE AS load FROM visitor_events)
),
known AS (
    SELECT * FROM visitor_events JOIN loads ON arrived_at::DATE <= load
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
held AS (
    SELECT 'stay' AS log_name, event_id, lead(event_id) OVER in_area AS second_event_id, user_id, load, next_load
    FROM known WHERE area_id IS NOT NULL
    WINDOW in_area AS (PARTITION BY load, user_id, area_id ORDER BY event_time, event_id)
    QUALIFY action = 'in' AND lead(action) OVER in_area = 'out'
    UNION ALL
    SELECT 'route', event_id, lead(event_id) OVER pass, user_id, load, next_load
    FROM known WINDOW pass AS (PARTITION BY load, user_id ORDER BY event_time, event_id)
    QUALIFY action = 'out' AND lead(action) OVER pass = 'in' AND lead(area_id) OVER pass <> area_id
)
SELECT log_name, event_id AS first_event_id, second_event_id, user_id, min(load) AS added_on,
       last(next_load ORDER BY load) AS withdrawn_on
FROM held GROUP BY ALL"""

TRAFFIC_INCREMENTAL_LOADS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}
SELECT area_id, window_end, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count,
       count(DISTINCT arrived_at::DATE) AS loads, max(arrived_at::DATE) AS last_load
FROM located GROUP BY ALL"""

TRAFFIC_RETENTION_ROLLUP = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
aged AS (
    SELECT *, max(event_date) OVER () - event_date AS age,
           {sql.IN_COUNT} OVER (PARTITION BY area_id, window_end) AS minute_in
    FROM located
),
grained AS (SELECT *, CASE WHEN age <= 1 THEN 'minute' WHEN age <= 7 THEN 'hour' ELSE 'day' END AS grain FROM aged)
SELECT area_id, date_trunc(grain, event_time) AS period_start, grain, {sql.IN_COUNT} AS in_count,
       {sql.OUT_COUNT} AS out_count,
       max(minute_in) AS peak_minute_in
FROM grained GROUP BY ALL"""

DAILY_AREA_REPORT = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}, {sql.STAYS},
days AS (
    SELECT area_id, event_date, {sql.IN_COUNT} AS entries, count(DISTINCT user_id) FILTER (action = 'in') AS visitors
    FROM located GROUP BY ALL
),
begun AS (
    SELECT area_id, entry_time::DATE AS event_date, count(*) AS stays, avg(duration_minutes) AS avg_minutes
    FROM stays GROUP BY ALL
)
SELECT d.*, coalesce(stays, 0) AS stays, avg_minutes,
       rank() OVER (PARTITION BY d.event_date ORDER BY d.entries DESC)::INT AS entries_rank,
       d.entries / nullif(earlier.entries, 0) - 1 AS week_change
FROM days d LEFT JOIN begun USING (area_id, event_date)
LEFT JOIN days earlier ON earlier.area_id = d.area_id AND earlier.event_date = d.event_date - 7"""
