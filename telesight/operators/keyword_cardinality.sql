-- Users, distinct top keywords and null top keywords per month.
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
SELECT period, COUNT(*) AS users, COUNT(DISTINCT most_search) AS distinct_keywords,
       COUNT(*) FILTER (WHERE most_search IS NULL) AS null_keywords
FROM top GROUP BY period
