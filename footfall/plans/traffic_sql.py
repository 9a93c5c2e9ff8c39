"""DuckDB reference SQL for the queries in `traffic`."""

from footfall.plans import shared_sql as sql

AREA_TRAFFIC_PER_MINUTE = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}
SELECT area_id, window_end, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count FROM located GROUP BY ALL"""

AREA_NET_FLOW_10S = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}
SELECT area_id, time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       sum(step)::BIGINT AS net_change
FROM located GROUP BY 1, 2"""

TRAFFIC_AREA_AND_PARK = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS}
SELECT area_id, window_end, 0 AS is_park, {sql.IN_COUNT} AS in_count, {sql.OUT_COUNT} AS out_count
FROM located GROUP BY 1, 2
UNION ALL SELECT NULL, window_end, 1, {sql.IN_COUNT}, {sql.OUT_COUNT} FROM located GROUP BY window_end"""

WEEKLY_TRAFFIC_PROFILE = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
hours AS (
    SELECT area_id, event_date, isodow(event_date)::INT AS weekday, hour(event_time)::INT AS hour_of_day,
           count(*) AS hourly
    FROM located WHERE action = 'in' GROUP BY ALL
),
open_dates AS (SELECT isodow(event_date) AS weekday, count(DISTINCT event_date) AS dates FROM located GROUP BY ALL)
SELECT area_id, hours.weekday, hour_of_day, sum(hourly)::BIGINT AS entries, entries / any_value(dates) AS avg_entries,
       max(hourly) AS max_entries
FROM hours JOIN open_dates USING (weekday) GROUP BY 1, 2, 3"""

TRAFFIC_ANOMALIES = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
hours AS (
    SELECT DISTINCT event_date + to_hours(hour_of_day) AS hour_start
    FROM (SELECT DISTINCT event_date, unnest(range(24)) AS hour_of_day FROM located)
),
slots AS (
    SELECT area_id, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
    FROM (SELECT DISTINCT area_id FROM located)
),
counted AS (
    SELECT area_id, date_trunc('hour', event_time) AS hour_start, {sql.IN_COUNT} AS counted FROM located GROUP BY ALL
),
centred AS (
    SELECT area_id, hour_start, coalesce(counted, 0) AS entries,
           median(coalesce(counted, 0)) OVER (PARTITION BY area_id, hour(hour_start)) AS usual
    FROM slots LEFT JOIN counted USING (area_id, hour_start)
)
SELECT *, (entries - usual) / greatest(1, median(abs(entries - usual))
    OVER (PARTITION BY area_id, hour(hour_start))) AS score
FROM centred QUALIFY abs(score) >= 5"""

PARK_ADMISSIONS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
marked AS (
    SELECT area_id, date_trunc('hour', event_time) AS hour_start,
           action = 'in' AND {sql.IN_COUNT} OVER visit = 1 AS is_admission,
           action = 'out' AND lead(event_id) OVER visit IS NULL AS is_departure
    FROM located WHERE user_id IS NOT NULL AND action IN ('in', 'out')
    WINDOW visit AS (PARTITION BY user_id, event_date ORDER BY event_time, event_id)
),
hours AS (
    SELECT area_id, hour_start, count(*) FILTER (is_admission) AS admissions,
           count(*) FILTER (is_departure) AS departures
    FROM marked WHERE is_admission OR is_departure GROUP BY ALL
)
SELECT *, sum(admissions) OVER (PARTITION BY area_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS admitted_so_far
FROM hours"""
