-- Active days, last day, silence at the end and longest pause per contract, 2022-04-01 .. 2022-04-30.
WITH days AS (
    SELECT DISTINCT _source.Contract AS contract,
           CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS day
    FROM viewing_log
    WHERE _source.Contract IS NOT NULL
),
gaps AS (
    SELECT contract, day, day - LAG(day) OVER (PARTITION BY contract ORDER BY day) - 1 AS pause
    FROM days
    WHERE day BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
)
SELECT contract, COUNT(*) AS active_days, MAX(day) AS last_day,
       CAST(DATE '2022-04-30' - MAX(day) AS INTEGER) AS silent_days,
       CAST(COALESCE(MAX(pause), 0) AS INTEGER) AS longest_pause
FROM gaps
GROUP BY contract
