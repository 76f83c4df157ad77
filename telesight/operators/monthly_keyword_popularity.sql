-- Searches and users per month and non-null keyword, with competition rank.
WITH stats AS (
    SELECT substr(source_day, 1, 6) AS period, keyword, COUNT(*) AS searches,
           COUNT(DISTINCT user_id) AS users
    FROM search_log WHERE keyword IS NOT NULL GROUP BY ALL
)
SELECT period, keyword, searches, users,
       CAST(RANK() OVER (PARTITION BY period ORDER BY searches DESC) AS INTEGER) AS rank
FROM stats
