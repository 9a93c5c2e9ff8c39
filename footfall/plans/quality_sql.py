"""DuckDB reference SQL for the queries in `quality`."""

from footfall.plans import shared_sql as sql

TOPIC_OFFSET_AUDIT = """
WITH landed AS (
    SELECT topic_partition, topic_offset, count(*) AS copies,
           coalesce(topic_offset - lag(topic_offset)
               OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1, 0) AS skipped
    FROM visitor_messages GROUP BY 1, 2
)
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, count(*) AS offsets,
       (sum(copies) - offsets)::BIGINT AS repeated_rows, count(*) FILTER (skipped > 0) AS gaps,
       last_offset - first_offset + 1 - offsets AS missing_offsets, max(skipped) AS longest_gap
FROM landed GROUP BY topic_partition"""

EVENT_QUALITY_REPORT = """
WITH numbered AS (
    SELECT *, row_number()
        OVER (PARTITION BY event_time, area_id, action, user_id ORDER BY arrived_at, event_id) AS copy
    FROM visitor_events
)
SELECT arrived_at::DATE AS arrival_date, count(*) AS total_rows, count(*) - count(event_time) AS null_time,
       count(*) - count(area_id) AS null_area, count(*) - count(user_id) AS null_user,
       count(*) FILTER (action IS NULL OR action NOT IN ('in', 'out')) AS odd_action,
       count(*) FILTER (area_id = '' OR user_id = '') AS blank_id,
       count(*) FILTER (length(area_id) > 255 OR length(user_id) > 255) AS long_id,
       count(*) FILTER (event_time > arrived_at) AS future_time, count(*) FILTER (copy > 1) AS resends
FROM numbered GROUP BY 1"""

LATE_EVENT_AUDIT = f"""
WITH marked AS (SELECT *, {sql.PRECEDING_MAX_EVENT_TIME} - INTERVAL 5 SECOND AS watermark
    FROM visitor_events WHERE event_time IS NOT NULL)
SELECT event_id, area_id, event_time, watermark, date_sub('microsecond', event_time, watermark) / 1e6 AS seconds_behind,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark AS minute_closed
FROM marked WHERE event_time <= watermark"""

WATERMARK_DELAY_TUNING = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
marked AS (SELECT *, {sql.PRECEDING_MAX_EVENT_TIME} AS newest_before FROM located),
delays AS (SELECT unnest([0, 1, 5, 30, 60, 300, 3600]) AS delay_seconds)
SELECT delay_seconds, count(event_id) AS dropped_rows,
       dropped_rows / nullif((SELECT count(*) FROM located), 0) AS dropped_share,
       count(DISTINCT (area_id, window_end)) FILTER (event_id IS NOT NULL) AS minutes_affected
FROM delays LEFT JOIN marked ON newest_before - window_end >= to_seconds(delay_seconds) GROUP BY delay_seconds"""

UNPAIRED_SCANS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STAYS}
SELECT event_id, user_id, area_id, event_time,
       CASE WHEN action = 'in' AND next_id IS NULL THEN 'still_open' WHEN action = 'in' AND next_action
           = 'in' THEN 'double_entry'
            WHEN action = 'out' AND previous_id IS NULL THEN 'no_entry'
            WHEN action = 'out' AND previous_action = 'out' THEN 'double_exit' ELSE 'interrupted' END AS fault
FROM neighbours
WHERE (action = 'in' AND next_action IS DISTINCT FROM 'out')
    OR (action = 'out' AND previous_action IS DISTINCT FROM 'in')"""

SHARED_PASS_DETECTION = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STAYS},
ends AS (
    SELECT user_id, entry_time AS instant, 1 AS change FROM stays UNION ALL SELECT user_id, exit_time, -1 FROM stays
),
swept AS (SELECT *, sum(change) OVER (PARTITION BY user_id ORDER BY instant)::BIGINT AS open_stays FROM ends)
SELECT user_id, count(*) // 2 AS stays, max(open_stays) AS peak_open,
       first(instant ORDER BY open_stays DESC, instant) AS peak_time
FROM swept GROUP BY user_id HAVING peak_open >= 2"""

SILENT_AREA_GAPS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
gaps AS (
    SELECT area_id, lag(event_time) OVER (PARTITION BY area_id, event_date ORDER BY event_time) AS gap_start,
           event_time AS gap_end
    FROM located QUALIFY gap_end >= gap_start + INTERVAL 60 MINUTE
)
SELECT gaps.*, date_sub('minute', gap_start, gap_end) AS gap_minutes, count(*) AS park_rows
FROM gaps JOIN located ON event_time > gap_start AND event_time < gap_end GROUP BY ALL"""

READER_TIMING_FAULTS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
delays AS (
    SELECT area_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS period_start,
           date_sub('microsecond', event_time, arrived_at) / 1e6 AS seconds,
           count(*) OVER (PARTITION BY area_id, time_bucket(INTERVAL 15 MINUTE, event_time)) AS all_scans
    FROM located
)
SELECT area_id, period_start, CASE WHEN seconds < 0 THEN 'clock_ahead' ELSE 'offline' END AS fault,
       count(*) AS affected_scans, avg(seconds) AS avg_delay_seconds, all_scans AS scans
FROM delays WHERE abs(seconds) > 60 GROUP BY ALL HAVING count(*) >= 3 AND 2 * count(*) > all_scans"""

UNKNOWN_AREA_IDS = """
WITH unknown AS (
    SELECT area_id, count(*) AS event_rows, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM visitor_events ANTI JOIN area_thresholds USING (area_id) WHERE area_id IS NOT NULL GROUP BY area_id
)
SELECT *, (SELECT min(known.area_id) FROM area_thresholds known
           WHERE nfc_normalize(lower(trim(known.area_id, ' ')))
               = nfc_normalize(lower(trim(unknown.area_id, ' ')))) AS suggested_area
FROM unknown"""
