-- Contracts per number of active days in April 2022, with running total and level.
WITH records AS (
    SELECT _source.Contract AS contract,
           _source.AppName AS app_name,
           _source.TotalDuration AS total_duration,
           CASE WHEN _source.AppName IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'APP') THEN 'tv'
                WHEN _source.AppName IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET') THEN 'movies'
                WHEN _source.AppName = 'RELAX' THEN 'entertainment'
                WHEN _source.AppName = 'CHILD' THEN 'kids'
                WHEN _source.AppName = 'SPORT' THEN 'sports'
                ELSE 'error' END AS category,
           CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS event_date
    FROM viewing_log
),
days AS (
    SELECT contract, COUNT(DISTINCT event_date) AS active_days
    FROM records
    WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30' AND contract IS NOT NULL
    GROUP BY contract
),
hist AS (
    SELECT active_days, COUNT(*) AS contracts FROM days GROUP BY active_days
)
SELECT active_days, contracts,
       CAST(SUM(contracts) OVER (ORDER BY active_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_contracts,
       CASE WHEN active_days >= 15 THEN 'High' ELSE 'Low' END AS active
FROM hist
