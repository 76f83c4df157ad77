-- The 20 keywords with the largest growth in searches from 202206 to 202207.
WITH counts AS (
    SELECT keyword,
           COUNT(*) FILTER (WHERE substr(source_day, 1, 6) = '202206') AS searches_t6,
           COUNT(*) FILTER (WHERE substr(source_day, 1, 6) = '202207') AS searches_t7
    FROM search_log
    WHERE keyword IS NOT NULL AND substr(source_day, 1, 6) IN ('202206', '202207')
    GROUP BY keyword
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY searches_t7 - searches_t6 DESC, keyword ASC) AS INTEGER) AS rank,
       keyword, searches_t6, searches_t7, searches_t7 - searches_t6 AS growth
FROM counts
ORDER BY growth DESC, keyword ASC
LIMIT 20
