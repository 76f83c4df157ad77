-- Searches and users per month and hour of the client time.
SELECT substr(source_day, 1, 6) AS period, CAST(hour(event_time) AS INTEGER) AS hour,
       COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users
FROM search_log WHERE event_time IS NOT NULL GROUP BY ALL
