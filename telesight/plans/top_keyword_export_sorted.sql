-- Each user's most searched raw keyword per month; ties to the first keyword, null last.
SELECT period, user_id, keyword AS most_search
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY period, user_id
                                     ORDER BY searches DESC, keyword ASC NULLS LAST) AS rn
        FROM (SELECT substr(source_day, 1, 6) AS period, user_id, keyword, COUNT(*) AS searches
              FROM search_log GROUP BY ALL)
    )
    WHERE rn = 1
