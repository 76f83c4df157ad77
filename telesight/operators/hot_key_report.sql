-- Contracts and search accounts with at least 1% of their log's rows (null is a key value).
WITH v AS (
    SELECT _source.Contract AS key_value, COUNT(*) AS rows FROM viewing_log GROUP BY 1
),
s AS (
    SELECT user_id AS key_value, COUNT(*) AS rows FROM search_log GROUP BY 1
)
SELECT 'viewing_log' AS table_name, key_value, rows,
       100.0::DOUBLE * rows / (SELECT COUNT(*) FROM viewing_log) AS share_pct
FROM v WHERE rows * 100.0 >= 1.0 * (SELECT COUNT(*) FROM viewing_log)
UNION ALL
SELECT 'search_log', key_value, rows, 100.0::DOUBLE * rows / (SELECT COUNT(*) FROM search_log)
FROM s WHERE rows * 100.0 >= 1.0 * (SELECT COUNT(*) FROM search_log)
