-- Monthly cost per tagged team.
SELECT
    account_locator,
    date_trunc('month', start_time)::DATE AS month,
    currency,
    team,
    count(*) AS queries,
    coalesce(sum(query_credits), 0) AS query_credits,
    coalesce(sum(query_cost), 0) AS query_cost
FROM cost_per_query
JOIN query_teams USING (account_locator, query_id)
GROUP BY ALL
