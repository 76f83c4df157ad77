-- Searches per month and contract, by the links in force when each search was made.
WITH searches AS (
    SELECT row_number() OVER () AS search, substr(source_day, 1, 6) AS period, user_id, event_time, keyword
    FROM search_log
),
tagged AS (
    SELECT DISTINCT s.search, s.period, s.user_id, s.keyword, l.contract
    FROM searches s
    LEFT JOIN contract_accounts l
      ON l.user_id = s.user_id AND l.linked_at <= s.event_time AND (l.unlinked_at IS NULL OR l.unlinked_at > s.event_time)
),
ranked AS (
    SELECT period, contract, keyword,
           ROW_NUMBER() OVER (PARTITION BY period, contract ORDER BY COUNT(*) DESC, keyword ASC NULLS LAST) AS rn
    FROM tagged
    GROUP BY period, contract, keyword
),
totals AS (
    SELECT period, contract, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS accounts
    FROM tagged
    GROUP BY period, contract
)
SELECT t.period, t.contract, t.searches, t.accounts, r.keyword AS most_search
FROM totals t JOIN ranked r ON r.period = t.period AND r.contract IS NOT DISTINCT FROM t.contract AND r.rn = 1
