-- Searches per keyword and hour of the client time.
SELECT date_trunc('hour', event_time) AS window_start, keyword, COUNT(*) AS searches
FROM search_log WHERE event_time IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL
