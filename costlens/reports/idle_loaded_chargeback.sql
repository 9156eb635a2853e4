-- Each warehouse-day's credits, shared among its roles by run time.
SELECT
    account_locator,
    warehouse_id,
    date,
    role_name,
    ms IS NULL AS is_unused,
    coalesce(ms, 0)::BIGINT AS run_ms,
    credits * coalesce(ms / sum(ms) OVER (PARTITION BY account_locator, warehouse_id, date), 1)
        AS compute_credits
FROM daily_warehouse_credits
LEFT JOIN (
    SELECT account_locator, warehouse_id, hour_start::DATE AS date, role_name, sum(slice_ms) AS ms
    FROM query_hour_slices
    JOIN distinct_history USING (account_locator, query_id, warehouse_id)
    WHERE slice_ms > 0
    GROUP BY ALL
) USING (account_locator, warehouse_id, date)
