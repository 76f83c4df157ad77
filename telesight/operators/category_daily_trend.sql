-- Viewing time and contracts per day and category with 7-day averages; unwatched categories count as 0.
WITH records AS (
    SELECT _source.Contract AS contract, _source.TotalDuration AS total_duration,
           CASE WHEN _source.AppName IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'APP') THEN 'tv'
                WHEN _source.AppName IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET') THEN 'movies'
                WHEN _source.AppName = 'RELAX' THEN 'entertainment'
                WHEN _source.AppName = 'CHILD' THEN 'kids'
                WHEN _source.AppName = 'SPORT' THEN 'sports'
                ELSE 'error' END AS category,
           CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS event_date
    FROM viewing_log
),
grid AS (
    SELECT event_date, category
    FROM (SELECT DISTINCT event_date FROM records WHERE event_date IS NOT NULL),
         (SELECT unnest(['tv', 'movies', 'sports', 'kids', 'entertainment', 'error']) AS category)
),
totals AS (
    SELECT event_date, category, CAST(COALESCE(SUM(total_duration), 0) AS BIGINT) AS total_duration, COUNT(DISTINCT contract) AS contracts
    FROM grid LEFT JOIN records USING (event_date, category)
    GROUP BY event_date, category
)
SELECT *, AVG(total_duration) OVER last_week AS avg_duration_7d, AVG(contracts) OVER last_week AS avg_contracts_7d
FROM totals
WINDOW last_week AS (PARTITION BY category ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
