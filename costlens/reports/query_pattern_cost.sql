-- Credits per statement pattern.
SELECT
    account_locator,
    pattern,
    count(*) AS queries,
    count(DISTINCT user_name) AS users,
    coalesce(sum(query_credits), 0) AS query_credits
FROM query_history_enriched
JOIN query_patterns USING (account_locator, query_id)
GROUP BY ALL
