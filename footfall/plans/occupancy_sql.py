"""DuckDB reference SQL for the queries in `occupancy`."""

from footfall.plans import shared_sql as sql

AREA_OCCUPANCY = f"WITH {sql.ARCHIVE_SCANS}, {sql.HEADCOUNTS} SELECT area_id, current_visitors FROM headcounts"

AREA_NET_FLOW = f"WITH {sql.ARCHIVE_SCANS}, {sql.HEADCOUNTS} SELECT area_id, balance AS current_visitors FROM headcounts"

AREA_SATURATION = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.CURRENT_LEVELS}
SELECT area_id, current_visitors, {sql.WARNING_THRESHOLD} AS warning_threshold, {sql.ALERT_THRESHOLD} AS alert_threshold,
       {sql.LABEL} AS alert_level
FROM present"""

AREA_GAUGE = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.CURRENT_LEVELS}
SELECT area_id, current_visitors,
       CASE WHEN alert_threshold > 0 THEN 100 * current_visitors / alert_threshold END AS percent,
       replace(level, 'normal', 'green') AS colour, current_visitors <= comfort_threshold AS within_comfort
FROM present"""

PARK_SATURATION = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.HEADCOUNTS},
plans AS (
    SELECT *, (SELECT coalesce(sum(current_visitors), 0) FROM headcounts)::BIGINT AS current_visitors
    FROM park_thresholds
)
SELECT plan_id, current_visitors, replace({sql.LEVEL}, 'normal', 'green') AS colour FROM plans"""

AREA_OCCUPANCY_TREND = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.RUNNING_HEADCOUNTS}
SELECT area_id, window_end, last(current_visitors ORDER BY event_time, event_id) AS current_visitors
FROM running GROUP BY 1, 2"""

DAILY_PEAK_OCCUPANCY = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.RUNNING_HEADCOUNTS}
SELECT area_id, event_date, max(current_visitors) AS peak_visitors,
       first(event_time ORDER BY current_visitors DESC, event_time) AS peak_time,
       last(current_visitors ORDER BY event_time, event_id) AS closing_visitors
FROM running GROUP BY ALL"""

NIGHTLY_COUNT_DRIFT = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
days AS (
    SELECT area_id, event_date, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count,
           count(*) - in_count - out_count AS other_count, in_count - out_count - other_count AS day_net
    FROM located GROUP BY 1, 2
)
SELECT *, sum(day_net) OVER so_far::BIGINT AS counter_balance,
       sum(in_count - out_count) OVER so_far::BIGINT AS traffic_balance
FROM days WINDOW so_far AS (PARTITION BY area_id ORDER BY event_date)"""

THRESHOLD_RECOMMENDATION = f"""
WITH history AS (
    SELECT area_id, count(*) AS readings, list(current_visitors ORDER BY current_visitors) AS ascending,
           avg((current_visitors > warning_threshold)::INT) AS share_over_warning
    FROM ({AREA_OCCUPANCY_TREND}) LEFT JOIN area_thresholds USING (area_id) GROUP BY area_id
)
SELECT area_id, readings, ascending[ceil(75 * readings / 100)::BIGINT] AS proposed_comfort,
       ascending[ceil(90 * readings / 100)::BIGINT] AS proposed_warning,
       ascending[ceil(99 * readings / 100)::BIGINT] AS proposed_alert, share_over_warning
FROM history"""
