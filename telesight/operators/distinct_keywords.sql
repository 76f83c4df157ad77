-- Distinct non-null top keywords over all months, with periods and user rows.
WITH top AS (
    SELECT period, user_id, keyword AS most_search
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY period, user_id
                                     ORDER BY searches DESC, keyword ASC NULLS LAST) AS rn
        FROM (SELECT substr(source_day, 1, 6) AS period, user_id, keyword, COUNT(*) AS searches
              FROM search_log GROUP BY ALL)
    )
    WHERE rn = 1
)
SELECT most_search AS keyword, COUNT(DISTINCT period) AS periods, COUNT(*) AS users
FROM top WHERE most_search IS NOT NULL GROUP BY most_search
