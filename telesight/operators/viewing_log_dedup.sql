-- One flattened row per viewing document id.
SELECT DISTINCT ON (_id) _id, _source.Contract AS contract, _source.Mac AS mac, _source.AppName AS app_name,
       _source.TotalDuration AS total_duration,
       CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS event_date
FROM viewing_log
