-- Every search event with its month and the date named by its file day.
SELECT event_id, substr(source_day, 1, 6) AS period,
       CAST(try_strptime(CASE WHEN regexp_full_match(source_day, '[0-9]{8}') THEN source_day END, '%Y%m%d') AS DATE) AS file_date,
       event_time, user_id, keyword, platform, network_type
FROM search_log
