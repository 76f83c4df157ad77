-- Distinct active days per contract text over 2022-04-01 .. 2022-04-30.
WITH records AS (
    SELECT _source.Contract AS contract,
           CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS event_date
    FROM viewing_log
)
SELECT contract, COUNT(DISTINCT event_date) AS active_days
FROM records
WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
GROUP BY contract
