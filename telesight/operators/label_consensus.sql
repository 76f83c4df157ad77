-- Majority valid human genre per labelled keyword and the annotators' agreement.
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
)
SELECT * FROM consensus
