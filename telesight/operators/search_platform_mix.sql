-- Searches, users and null-keyword searches per month and platform.
SELECT substr(source_day, 1, 6) AS period, platform, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE keyword IS NULL) AS null_keyword_searches
FROM search_log GROUP BY ALL
