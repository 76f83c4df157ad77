-- Searches per month (from the file day), user and raw keyword.
SELECT substr(source_day, 1, 6) AS period, user_id, keyword, COUNT(*) AS searches
FROM search_log
GROUP BY ALL
