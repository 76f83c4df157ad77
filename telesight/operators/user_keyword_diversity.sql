-- Searches, distinct keywords (null counted) and the top keyword's share per month and user.
WITH counts AS (
    SELECT substr(source_day, 1, 6) AS period, user_id, keyword, COUNT(*) AS searches
    FROM search_log GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, user_id
                                 ORDER BY searches DESC, keyword ASC NULLS LAST) AS rn
    FROM counts
)
SELECT period, user_id, CAST(SUM(searches) AS BIGINT) AS searches, COUNT(*) AS distinct_keywords,
       MAX(CASE WHEN rn = 1 THEN searches END) AS top_searches,
       MAX(CASE WHEN rn = 1 THEN searches END)::DOUBLE / SUM(searches) AS top_share
FROM ranked
GROUP BY period, user_id
