-- Distinct contracts and all records per file day.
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
)
SELECT event_date, COUNT(DISTINCT contract) AS contracts, COUNT(*) AS records
FROM records
GROUP BY event_date
