-- Agreement of the offline rule genre with the human consensus, per consensus genre.
WITH l AS (
    SELECT keyword, CASE WHEN genre IN ('Action', 'Romance', 'Comedy', 'Horror', 'Animation', 'Drama', 'C Drama', 'K Drama', 'Sports', 'Music', 'Reality Show', 'TV Channel', 'News', 'Other') THEN genre END AS vg FROM keyword_labels
),
per AS (SELECT keyword, vg, COUNT(*) AS n FROM l GROUP BY ALL),
agg AS (
    SELECT keyword, CAST(SUM(n) AS BIGINT) AS labels,
           CAST(SUM(CASE WHEN vg IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS valid_labels
    FROM per GROUP BY keyword
),
best AS (
    SELECT keyword, vg AS genre, n
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY keyword ORDER BY n DESC, vg ASC) AS rn
          FROM per WHERE vg IS NOT NULL)
    WHERE rn = 1
),
consensus AS (
    SELECT a.keyword, a.labels, a.valid_labels, b.genre,
           CASE WHEN a.valid_labels > 0 THEN b.n::DOUBLE / a.valid_labels END AS agreement
    FROM agg a LEFT JOIN best b USING (keyword)
),
scored AS (
    SELECT keyword, genre,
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
                ELSE 'Other' END AS predicted
    FROM consensus WHERE genre IS NOT NULL
)
SELECT genre, COUNT(*) AS keywords, COUNT(*) FILTER (WHERE predicted = genre) AS agree,
       (COUNT(*) FILTER (WHERE predicted = genre))::DOUBLE / COUNT(*) AS accuracy
FROM scored GROUP BY genre
