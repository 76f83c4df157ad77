-- Contracts and percentage per activity level in the April profile.
WITH profile AS (
-- Viewing profile for 2022-04-01 .. 2022-04-30: one row per contract text (null is one row).
WITH records AS (
    SELECT _source.Contract AS contract,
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
in_range AS (
    SELECT * FROM records WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
),
totals AS (
    SELECT contract,
           CAST(SUM(CASE WHEN category = 'error' THEN total_duration END) AS BIGINT) AS error,
           CAST(SUM(CASE WHEN category = 'entertainment' THEN total_duration END) AS BIGINT) AS entertainment,
           CAST(SUM(CASE WHEN category = 'movies' THEN total_duration END) AS BIGINT) AS movies,
           CAST(SUM(CASE WHEN category = 'kids' THEN total_duration END) AS BIGINT) AS kids,
           CAST(SUM(CASE WHEN category = 'sports' THEN total_duration END) AS BIGINT) AS sports,
           CAST(SUM(CASE WHEN category = 'tv' THEN total_duration END) AS BIGINT) AS tv,
           COUNT(DISTINCT event_date) AS active_days
    FROM in_range
    GROUP BY contract
),
best AS (
    SELECT *, greatest(tv, movies, sports, kids, entertainment) AS top FROM totals
)
SELECT contract, error, entertainment, movies, kids, sports, tv,
       CASE WHEN contract IS NULL THEN NULL WHEN active_days >= 15 THEN 'High' ELSE 'Low' END AS active,
       CASE WHEN tv = top THEN 'Truyền Hình'
            WHEN movies = top THEN 'Phim Truyện'
            WHEN sports = top THEN 'Thể Thao'
            WHEN kids = top THEN 'Thiếu Nhi'
            WHEN entertainment = top THEN 'Giải Trí' END AS most_watch,
       concat_ws('-',
                 CASE WHEN entertainment IS NOT NULL THEN 'Giải Trí' END,
                 CASE WHEN movies IS NOT NULL THEN 'Phim Truyện' END,
                 CASE WHEN sports IS NOT NULL THEN 'Thể Thao' END,
                 CASE WHEN kids IS NOT NULL THEN 'Thiếu Nhi' END,
                 CASE WHEN tv IS NOT NULL THEN 'Truyền Hình' END) AS taste
FROM best
),
counts AS (
    SELECT active, COUNT(*) AS contracts FROM profile WHERE active IS NOT NULL GROUP BY active
)
SELECT active, contracts, 100.0::DOUBLE * contracts / SUM(contracts) OVER () AS share_pct
FROM counts
