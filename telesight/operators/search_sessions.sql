-- Each user's search sessions: runs of searches less than 30 minutes apart in client time.
WITH s AS (
    SELECT user_id, event_time, keyword,
           CASE WHEN LAG(event_time) OVER w IS NULL
                  OR event_time - LAG(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM search_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
    SELECT *, CAST(SUM(opens) OVER (PARTITION BY user_id ORDER BY event_time, opens DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session
    FROM s
)
SELECT user_id, session, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS searches, COUNT(DISTINCT keyword) AS distinct_keywords,
       CAST(epoch_us(MAX(event_time)) - epoch_us(MIN(event_time)) AS DOUBLE) / 1000000 AS duration_seconds
FROM numbered
GROUP BY user_id, session
