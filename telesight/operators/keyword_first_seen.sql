-- First and last file day, days and searches of each non-null keyword.
WITH s AS (
    SELECT keyword,
           CAST(try_strptime(CASE WHEN regexp_full_match(source_day, '[0-9]{8}') THEN source_day END, '%Y%m%d') AS DATE) AS day
    FROM search_log WHERE keyword IS NOT NULL
)
SELECT keyword, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(DISTINCT day) AS days, COUNT(*) AS searches
FROM s GROUP BY keyword
