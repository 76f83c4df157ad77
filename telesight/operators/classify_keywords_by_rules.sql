-- Rule genre of every distinct non-null search keyword.
SELECT keyword,
       CASE WHEN keyword IS NULL THEN 'Other'
                WHEN keyword = 'thuyếtminh' THEN 'Other'
                WHEN keyword = 'bigfoot' THEN 'Horror'
                WHEN keyword = 'capdoi' THEN 'Romance'
                WHEN keyword = 'ARGEN' THEN 'Sports'
                WHEN keyword = 'nhật ký' THEN 'Drama'
                WHEN keyword = 'PENT' THEN 'C Drama'
                WHEN keyword = 'running' THEN 'Reality Show'
                WHEN keyword = 'VTV3' THEN 'TV Channel'
                WHEN contains(lower(keyword), 'vtv') OR contains(lower(keyword), 'htv')
                     OR contains(lower(keyword), 'channel') THEN 'TV Channel'
                WHEN contains(lower(keyword), 'running') OR contains(lower(keyword), 'master key')
                     OR contains(lower(keyword), 'reality') THEN 'Reality Show'
                WHEN contains(lower(keyword), 'sex') OR contains(lower(keyword), 'romantic')
                     OR contains(lower(keyword), 'love') THEN 'Romance'
                WHEN contains(lower(keyword), 'potter') OR contains(lower(keyword), 'hogwarts') THEN 'Drama'
                ELSE 'Other' END AS genre
FROM (SELECT DISTINCT keyword FROM search_log WHERE keyword IS NOT NULL)
