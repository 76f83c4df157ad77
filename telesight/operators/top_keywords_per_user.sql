-- Each user's three most searched keywords per month, ranked.
SELECT period, user_id, CAST(rn AS INTEGER) AS rank, keyword, searches
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY period, user_id
                                 ORDER BY searches DESC, keyword ASC NULLS LAST) AS rn
    FROM (SELECT substr(source_day, 1, 6) AS period, user_id, keyword, COUNT(*) AS searches
          FROM search_log GROUP BY ALL)
)
WHERE rn <= 3
