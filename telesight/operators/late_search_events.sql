-- Per file day: events, late events, largest lateness in days, late events of an earlier month.
WITH s AS (
    SELECT source_day, event_time,
           CAST(try_strptime(CASE WHEN regexp_full_match(source_day, '[0-9]{8}') THEN source_day END, '%Y%m%d') AS DATE) AS day,
           CAST(event_time AS DATE) AS event_day
    FROM search_log
),
f AS (
    SELECT source_day, coalesce(event_day < day, false) AS late,
           CASE WHEN coalesce(event_day < day, false) THEN date_diff('day', event_day, day) END AS late_days,
           coalesce(event_day < day, false) AND strftime(event_time, '%Y%m') <> substr(source_day, 1, 6) AS crossing
    FROM s
)
SELECT source_day, COUNT(*) AS events, COUNT(*) FILTER (WHERE late) AS late_events,
       CAST(MAX(late_days) AS INTEGER) AS max_late_days, COUNT(*) FILTER (WHERE crossing) AS cross_month
FROM f GROUP BY source_day
