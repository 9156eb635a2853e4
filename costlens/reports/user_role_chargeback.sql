-- Monthly cost per user and role.
SELECT
    *,
    query_cost / nullif(sum(query_cost) OVER (PARTITION BY account_locator, month, currency), 0)
        AS cost_share
FROM (
    SELECT
        account_locator,
        date_trunc('month', start_time)::DATE AS month,
        currency,
        user_name,
        role_name,
        count(*) AS queries,
        count(*) - count(query_cost) AS unpriced_queries,
        coalesce(sum(compute_cost), 0) AS compute_cost,
        coalesce(sum(cloud_services_cost), 0) AS cloud_services_cost,
        coalesce(sum(query_cost), 0) AS query_cost
    FROM query_history_enriched
    GROUP BY ALL
)
