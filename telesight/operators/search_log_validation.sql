-- Events per file day and problem, each problem checked on its own.
WITH s AS (
    SELECT *, CAST(try_strptime(CASE WHEN regexp_full_match(source_day, '[0-9]{8}') THEN source_day END, '%Y%m%d') AS DATE) AS day,
           CAST(event_time AS DATE) AS event_day
    FROM search_log
),
flags AS (
    SELECT source_day, 'null_user' AS problem FROM s WHERE user_id IS NULL
    UNION ALL SELECT source_day, 'null_keyword' FROM s WHERE keyword IS NULL
    UNION ALL SELECT source_day, 'blank_keyword' FROM s
        WHERE keyword IS NOT NULL AND regexp_full_match(keyword, '[\t\n\x{0B}\f\r\p{Z}]*')
    UNION ALL SELECT source_day, 'null_time' FROM s WHERE event_time IS NULL
    UNION ALL SELECT source_day, 'late' FROM s WHERE event_day < day
    UNION ALL SELECT source_day, 'early' FROM s WHERE event_day > day
),
copies AS (
    SELECT source_day, CAST(SUM(n - 1) AS BIGINT) AS events
    FROM (SELECT source_day, event_id, COUNT(*) AS n FROM search_log GROUP BY ALL)
    WHERE n > 1 GROUP BY source_day
)
SELECT source_day, problem, COUNT(*) AS events FROM flags GROUP BY ALL
UNION ALL
SELECT source_day, 'duplicate', events FROM copies
