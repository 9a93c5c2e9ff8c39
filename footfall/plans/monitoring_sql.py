"""DuckDB reference SQL for the final results of the jobs in `monitoring`."""

from footfall.plans import shared_sql as sql

INGEST_VISITOR_EVENTS = f"""
WITH {sql.TOPIC_SCANS} SELECT event_id AS message_id, event_time, area_id, action, user_id FROM scans"""

REJECTED_MESSAGES = f"""
WITH {sql.DECODED}
SELECT message_id, topic_partition, topic_offset, reason, payload FROM decoded WHERE reason IS NOT NULL"""

OCCUPANCY_JOB = f"""
WITH {sql.TOPIC_SCANS}, {sql.HEADCOUNTS}
SELECT area_id, current_visitors FROM headcounts
UNION ALL SELECT area_id, current_visitors FROM prior_occupancy ANTI JOIN headcounts USING (area_id)"""

NET_FLOW_JOB = f"WITH {sql.TOPIC_SCANS}, {sql.HEADCOUNTS} SELECT area_id, balance AS current_visitors FROM headcounts"

OCCUPANCY_RESUME_FROM_STORED = f"""
WITH {sql.TOPIC_SCANS}, {sql.HEADCOUNTS},
resumed AS (
    SELECT area_id, coalesce(stored.current_visitors, 0) AS opening, coalesce(balance, 0) AS net_change
    FROM headcounts FULL JOIN prior_occupancy stored USING (area_id)
)
SELECT *, greatest(0, opening + net_change) AS current_visitors FROM resumed"""

# Excludes `last_alert_time`, which is set at write time.
CURRENT_ALERTS_WITHOUT_TIME = f"""
WITH {sql.TOPIC_SCANS}, {sql.CURRENT_LEVELS}
SELECT area_id, current_visitors, {sql.LABEL} AS alert_level, {sql.MESSAGE} AS alert_message
FROM present WHERE level <> 'normal'
UNION ALL
SELECT area_id, current_visitors, alert_level, alert_message FROM prior_alerts ANTI JOIN headcounts USING (area_id)"""

TRAFFIC_PER_MINUTE_JOB = f"""
WITH {sql.TOPIC_SCANS}, {sql.AREA_SCANS},
minutes AS (
    SELECT area_id, window_end, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count FROM located GROUP BY ALL
)
SELECT * FROM minutes
UNION ALL SELECT area_id, window_end, in_count, out_count
FROM prior_traffic ANTI JOIN minutes USING (area_id, window_end)"""

NET_FLOW_10S_JOB = f"""
WITH {sql.TOPIC_SCANS}, {sql.AREA_SCANS}
SELECT area_id, time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       sum(step)::BIGINT AS net_change
FROM located GROUP BY 1, 2"""

STAY_DURATION_JOB = (
    f"WITH {sql.TOPIC_SCANS}, {sql.STAYS} SELECT {sql.STAY_COLUMNS} FROM stays"
)

ROUTE_LOG_JOB = (
    f"WITH {sql.TOPIC_SCANS}, {sql.MOVES} SELECT {sql.MOVE_COLUMNS} FROM moves"
)

ALERT_LOG_JOB = f"""
WITH {sql.TOPIC_SCANS}, {sql.LEVELS}
SELECT event_id AS message_id, {sql.ALERT_LOG_COLUMNS} FROM levels WHERE level <> previous_level"""

MONITORING_APP = f"""
WITH {sql.TOPIC_SCANS}, {sql.CURRENT_LEVELS}, {sql.STAYS}, {sql.MOVES},
traffic AS (
    SELECT area_id, count(DISTINCT window_end) AS traffic_minutes, {sql.IN_COUNT} AS in_total,
           {sql.OUT_COUNT} AS out_total
    FROM located GROUP BY area_id
)
SELECT area_id, current_visitors, {sql.LABEL} AS alert_level, traffic_minutes, in_total, out_total,
       (SELECT count(*) FROM stays WHERE stays.area_id = present.area_id) AS stays,
       (SELECT count(*) FROM moves WHERE to_area = present.area_id) AS arrivals
FROM present JOIN traffic USING (area_id)"""

CONTROL_ROOM_APP = f"""
WITH {sql.TOPIC_SCANS}, {sql.LEVELS},
newest AS (SELECT max(event_time) AS shown_time, max(window_end) AS last_end FROM located HAVING count(*) > 0),
gauges AS (
    SELECT area_id, shown_time, greatest(0, sum(step))::BIGINT AS current_visitors FROM located, newest GROUP BY ALL
),
trend AS (
    SELECT area_id, last_end - INTERVAL (ago) MINUTE AS minute_end,
           greatest(0, sum(step) FILTER (event_time < last_end - INTERVAL (ago) MINUTE))::BIGINT AS current_visitors
    FROM located, newest, range(60) AS minutes(ago) GROUP BY 1, 2
),
park AS (SELECT shown_time, sum(current_visitors)::BIGINT AS current_visitors FROM gauges GROUP BY ALL)
SELECT 'gauge' AS panel, area_id AS subject, shown_time, current_visitors AS visitors, {sql.LEVEL} AS level
FROM gauges LEFT JOIN area_thresholds USING (area_id)
UNION ALL SELECT 'park', plan_id, shown_time, current_visitors, {sql.LEVEL} FROM park, park_thresholds
UNION ALL SELECT 'trend', area_id, minute_end, current_visitors, {sql.LEVEL}
FROM trend LEFT JOIN area_thresholds USING (area_id)
UNION ALL SELECT 'alert', area_id, event_time, current_visitors, level
FROM levels WHERE level NOT IN (previous_level, 'normal')"""

PRINT_DRY_RUN = f"""
SELECT 'stay' AS feed, area_id, user_id, exit_time AS row_time, duration_minutes AS amount FROM ({STAY_DURATION_JOB})
UNION ALL SELECT 'net_flow', area_id, NULL, window_end, net_change FROM ({NET_FLOW_10S_JOB})
UNION ALL SELECT 'occupancy', area_id, NULL, NULL, greatest(0, current_visitors) FROM ({NET_FLOW_JOB})"""
