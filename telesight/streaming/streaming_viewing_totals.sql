-- Records, viewing time and first and last file day per contract text, every file.
SELECT _source.Contract AS contract, COUNT(*) AS records, CAST(SUM(_source.TotalDuration) AS BIGINT) AS total_duration,
       MIN(CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE)) AS first_day,
       MAX(CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE)) AS last_day
FROM viewing_log GROUP BY 1
