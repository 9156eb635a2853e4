-- The cost of failed queries per error code.
SELECT
    account_locator,
    currency,
    error_code,
    count(*) AS queries,
    count(DISTINCT user_name) AS users,
    coalesce(sum(query_cost), 0) AS query_cost,
    coalesce(sum(query_cost), 0) / nullif(any_value(all_cost), 0) AS cost_share,
    last(error_message ORDER BY end_time, query_id) AS latest_message
FROM (
    SELECT *, sum(query_cost) OVER (PARTITION BY account_locator, currency) AS all_cost
    FROM query_history_enriched
)
WHERE execution_status IN ('FAIL', 'INCIDENT')
GROUP BY ALL
