-- Cost per client session.
SELECT
    account_locator,
    session_id,
    currency,
    min(start_time) AS first_start,
    max(end_time) AS last_end,
    count(*) AS queries,
    count(*) FILTER (ran_on_warehouse) AS warehouse_queries,
    coalesce(sum(query_cost), 0) AS query_cost,
    first(query_id ORDER BY round(query_cost, 6) DESC NULLS LAST, query_id) AS costliest_query_id
FROM query_history_enriched
WHERE session_id IS NOT NULL
GROUP BY ALL
