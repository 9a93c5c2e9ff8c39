"""Common table expressions, in DuckDB SQL, that the cross-checks of several queries use.

They state each definition in the most direct way, with no regard for scale.
"""

# `scans` is the input of all later fragments: either the archive or the decoded topic.
ARCHIVE_SCANS = "scans AS (SELECT * FROM visitor_events)"

DECODED = r"""
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM (SELECT DISTINCT * FROM visitor_messages)
),
fields AS (
    SELECT *, doc ->> 'event_time' AS written_time, doc ->> 'area_id' AS area_id,
           doc ->> 'action' AS action, doc ->> 'user_id' AS user_id,
           CASE WHEN regexp_full_match(written_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
                THEN TRY_CAST(left(rtrim(written_time, 'Z'), 23) AS TIMESTAMP) END AS event_time
    FROM parsed
),
decoded AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not_json_object' WHEN written_time IS NULL THEN 'no_event_time'
                   WHEN event_time IS NULL THEN 'bad_event_time' WHEN area_id IS NULL THEN 'no_area_id' END AS reason
    FROM fields
)"""

TOPIC_SCANS = f"""{DECODED},
scans AS (SELECT message_id AS event_id, event_time, area_id, action, user_id, arrived_at
    FROM decoded WHERE reason IS NULL)"""

AREA_SCANS = """
located AS (
    SELECT *, CASE WHEN action = 'in' THEN 1 ELSE -1 END AS step, event_time::DATE AS event_date,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
    FROM scans WHERE area_id IS NOT NULL AND event_time IS NOT NULL
)"""

IN_COUNT = "count(*) FILTER (action = 'in')"
OUT_COUNT = "count(*) FILTER (action = 'out')"
WARNING_THRESHOLD = "coalesce(warning_threshold, 99999)"
ALERT_THRESHOLD = "coalesce(alert_threshold, 999999)"

LEVEL = f"""CASE WHEN current_visitors > {WARNING_THRESHOLD}
            THEN CASE WHEN current_visitors > {ALERT_THRESHOLD} THEN 'red' ELSE 'yellow' END ELSE 'normal' END"""
LABEL = "CASE level WHEN 'red' THEN '红色警戒' WHEN 'yellow' THEN '黄色拥堵' END"
MESSAGE = f"""'【' || {LABEL} || '】区域: ' || area_id || ', 当前人数: ' || current_visitors || ', 已超过阈值: '
              || CASE level WHEN 'red' THEN {ALERT_THRESHOLD} ELSE {WARNING_THRESHOLD} END || '人, 请相关人员注意！'"""

HEADCOUNTS = f"""{AREA_SCANS},
headcounts AS (
    SELECT area_id, sum(step)::BIGINT AS balance, greatest(0, balance) AS current_visitors FROM located GROUP BY area_id
)"""

CURRENT_LEVELS = f"""{HEADCOUNTS},
present AS (SELECT *, {LEVEL} AS level FROM headcounts LEFT JOIN area_thresholds USING (area_id))"""

RUNNING_HEADCOUNTS = f"""{AREA_SCANS},
running AS (
    SELECT *, greatest(0, sum(step)
        OVER (PARTITION BY area_id ORDER BY event_time, event_id))::BIGINT AS current_visitors
    FROM located
)"""

LEVELS = f"""{RUNNING_HEADCOUNTS},
judged AS (SELECT *, {LEVEL} AS level FROM running LEFT JOIN area_thresholds USING (area_id)),
levels AS (
    SELECT *, lag(level, 1, 'normal') OVER area AS previous_level, lead(event_time) OVER area AS next_time
    FROM judged WINDOW area AS (PARTITION BY area_id ORDER BY event_time, event_id)
)"""

STAYS = """
neighbours AS (
    SELECT *, lead(action) OVER pair AS next_action, lead(event_time) OVER pair AS next_time,
           lead(event_id) OVER pair AS next_id, lag(action) OVER pair AS previous_action,
           lag(event_id) OVER pair AS previous_id
    FROM scans WHERE user_id IS NOT NULL AND area_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, area_id ORDER BY event_time, event_id)
),
stays AS (
    SELECT event_id AS entry_event_id, user_id, area_id, event_time AS entry_time, next_time AS exit_time,
           date_sub('minute', event_time, next_time) AS duration_minutes
    FROM neighbours WHERE action = 'in' AND next_action = 'out'
)"""

MOVES = """
moves AS (
    SELECT user_id, from_area, area_id AS to_area, event_time AS route_time,
           date_sub('minute', left_at, event_time) AS travel_time_minutes,
           date_sub('microsecond', left_at, event_time) AS micros
    FROM (
        SELECT *, lag(action) OVER pass AS previous_action, lag(area_id) OVER pass AS from_area,
               lag(event_time) OVER pass AS left_at
        FROM scans WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW pass AS (PARTITION BY user_id ORDER BY event_time, event_id)
    )
    WHERE previous_action = 'out' AND action = 'in' AND from_area <> area_id
)"""

ENTRIES = """
entries AS (
    SELECT *, event_time::DATE AS event_date FROM scans
    WHERE action = 'in' AND user_id IS NOT NULL AND area_id IS NOT NULL AND event_time IS NOT NULL
)"""

STOPS = f"""{ENTRIES},
stops AS (
    SELECT * FROM entries
    QUALIFY area_id IS DISTINCT FROM lag(area_id) OVER (PARTITION BY user_id, event_date ORDER BY event_time, event_id)
)"""

PRECEDING_MAX_EVENT_TIME = "max(event_time) OVER (ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

STAY_COLUMNS = "user_id, area_id, entry_time, exit_time, duration_minutes"
MOVE_COLUMNS = "user_id, from_area, to_area, route_time, travel_time_minutes"
ALERT_LOG_COLUMNS = f"""event_time AS alert_time, area_id, current_visitors, level AS alert_level,
    coalesce({MESSAGE}, area_id || ' is back to normal with ' || current_visitors || ' visitors') AS alert_message"""
