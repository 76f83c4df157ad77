-- One row per search event id.
SELECT DISTINCT ON (event_id) event_id, source_day, event_time, user_id, keyword, platform, network_type
FROM search_log
