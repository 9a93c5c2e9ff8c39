"""DuckDB SQL for the queries in `journeys`."""

from footfall.plans import shared_sql as sql

VISITOR_STAY_DURATION = (
    f"WITH {sql.ARCHIVE_SCANS}, {sql.STAYS} SELECT {sql.STAY_COLUMNS} FROM stays"
)

AREA_AVG_STAY = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STAYS}
SELECT area_id, avg(duration_minutes) AS avg_minutes, count(*) AS stays FROM stays GROUP BY ALL"""

STAY_DURATION_HISTOGRAM = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STAYS},
buckets AS (
    SELECT area_id, least(duration_minutes // 5 * 5, 120)::INT AS from_minutes, count(*) AS stays
    FROM stays GROUP BY ALL
)
SELECT *, sum(stays) OVER (PARTITION BY area_id ORDER BY from_minutes) / sum(stays)
    OVER (PARTITION BY area_id) AS cumulative_share
FROM buckets"""

PARK_AVG_STAY = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
spans AS (
    SELECT min(event_time) FILTER (action = 'in') AS first_in, max(event_time) FILTER (action = 'out') AS last_out
    FROM located WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT avg(date_sub('minute', first_in, last_out)) AS avg_minutes, count(*) AS users
FROM spans WHERE last_out >= first_in"""

VISITORS_INSIDE_ROSTER = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.AREA_SCANS},
latest AS (
    SELECT *, TIMESTAMP '2025-09-27 06:00:00' AS moment FROM located
    WHERE user_id IS NOT NULL AND action IN ('in', 'out') AND event_time <= moment
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT user_id, area_id, event_time AS entry_time, date_sub('minute', event_time, moment) AS minutes_inside,
       event_date = moment::DATE AS entered_today
FROM latest WHERE action = 'in'"""

RETURN_VISIT_COHORTS = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES},
visits AS (
    SELECT DISTINCT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS cohort_date FROM entries
),
sizes AS (SELECT cohort_date, count(DISTINCT user_id) AS size FROM visits GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_later, count(*) AS visitors,
       count(*) / any_value(size) AS share
FROM visits JOIN sizes USING (cohort_date) GROUP BY 1, 2"""

VISITOR_ROUTE_LOG = (
    f"WITH {sql.ARCHIVE_SCANS}, {sql.MOVES} SELECT {sql.MOVE_COLUMNS} FROM moves"
)

TOP_ROUTES = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.MOVES}
SELECT from_area, to_area, count(*) AS trips, avg(travel_time_minutes) AS avg_minutes FROM moves
GROUP BY ALL ORDER BY trips DESC, from_area, to_area LIMIT 10"""

ROUTE_TRANSITION_MATRIX = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.MOVES}
SELECT from_area, to_area, count(*) AS trips, count(DISTINCT user_id) AS travellers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_area) AS share, median(micros) / 1e6 AS median_seconds
FROM moves GROUP BY from_area, to_area"""

VISITOR_PATH = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES}
SELECT user_id, list(area_id ORDER BY event_time, event_id) AS path FROM entries GROUP BY ALL"""

TOP_ROUTE_SEQUENCES = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STOPS},
triples AS (
    SELECT user_id, area_id AS first_area, lead(area_id) OVER visit AS second_area,
           lead(area_id, 2) OVER visit AS third_area
    FROM stops WINDOW visit AS (PARTITION BY user_id, event_date ORDER BY event_time, event_id)
)
SELECT first_area, second_area, third_area, count(*) AS occurrences, count(DISTINCT user_id) AS visitors
FROM triples
WHERE third_area IS NOT NULL GROUP BY ALL ORDER BY occurrences DESC, first_area, second_area, third_area LIMIT 20"""

TOP_ITINERARIES = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.STOPS},
paths AS (SELECT list(area_id ORDER BY event_time, event_id) AS path FROM stops GROUP BY user_id, event_date)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position, path, count(*) AS visits
FROM paths WHERE len(path) >= 3 GROUP BY path QUALIFY position <= 20"""

AREA_COVISIT_AFFINITY = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES},
covered AS (
    SELECT *, count(*) OVER (PARTITION BY area_id) AS area_visits
    FROM (SELECT DISTINCT user_id, event_date, area_id FROM entries)
),
pairs AS (
    SELECT a.area_id AS area_a, b.area_id AS area_b, a.area_visits AS visits_a, b.area_visits AS visits_b,
           count(*) AS both_visits
    FROM covered a JOIN covered b USING (user_id, event_date) WHERE a.area_id < b.area_id GROUP BY ALL
)
SELECT area_a, area_b, both_visits,
       both_visits * (SELECT count(DISTINCT (user_id, event_date)) FROM covered) / (visits_a * visits_b) AS lift,
       both_visits / (visits_a + visits_b - both_visits) AS jaccard
FROM pairs"""
