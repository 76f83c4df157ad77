-- Monthly top keywords with their rule genre.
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
SELECT period, user_id, most_search,
       CASE WHEN most_search IS NULL THEN 'Other'
                WHEN most_search = 'thuyếtminh' THEN 'Other'
                WHEN most_search = 'bigfoot' THEN 'Horror'
                WHEN most_search = 'capdoi' THEN 'Romance'
                WHEN most_search = 'ARGEN' THEN 'Sports'
                WHEN most_search = 'nhật ký' THEN 'Drama'
                WHEN most_search = 'PENT' THEN 'C Drama'
                WHEN most_search = 'running' THEN 'Reality Show'
                WHEN most_search = 'VTV3' THEN 'TV Channel'
                WHEN contains(lower(most_search), 'vtv') OR contains(lower(most_search), 'htv')
                     OR contains(lower(most_search), 'channel') THEN 'TV Channel'
                WHEN contains(lower(most_search), 'running') OR contains(lower(most_search), 'master key')
                     OR contains(lower(most_search), 'reality') THEN 'Reality Show'
                WHEN contains(lower(most_search), 'sex') OR contains(lower(most_search), 'romantic')
                     OR contains(lower(most_search), 'love') THEN 'Romance'
                WHEN contains(lower(most_search), 'potter') OR contains(lower(most_search), 'hogwarts') THEN 'Drama'
                ELSE 'Other' END AS genre
FROM top
