-- Waiting runs at the credits per millisecond of their closest costed peers.
WITH known AS (
    SELECT account_locator, warehouse_id, warehouse_size, compute_credits, end_ms - start_ms AS ms
    FROM runs
    JOIN compute_cost USING (account_locator, query_id)
    WHERE compute_credits IS NOT NULL
),
waiting AS (
    SELECT
        account_locator, query_id, warehouse_id, start_time,
        end_ms - start_ms AS run_ms,
        (
            SELECT sum(compute_credits) / sum(ms) FROM known k
            WHERE k.account_locator = r.account_locator
                AND k.warehouse_size = r.warehouse_size
                AND k.warehouse_id = r.warehouse_id
        ) AS by_warehouse,
        (
            SELECT sum(compute_credits) / sum(ms) FROM known k
            WHERE k.account_locator = r.account_locator AND k.warehouse_size = r.warehouse_size
        ) AS by_size,
        (
            SELECT sum(compute_credits) / sum(ms) FROM known k
            WHERE k.account_locator = r.account_locator
        ) AS by_account
    FROM runs r
    SEMI JOIN (FROM uncosted_queries WHERE reason IN ('too_recent', 'past_horizon'))
        USING (account_locator, query_id)
)
SELECT
    w.account_locator, query_id, warehouse_id, run_ms,
    CASE
        WHEN by_warehouse IS NOT NULL THEN 'warehouse'
        WHEN by_size IS NOT NULL THEN 'size'
        WHEN by_account IS NOT NULL THEN 'account'
        ELSE 'none'
    END AS basis,
    run_ms * coalesce(by_warehouse, by_size, by_account) AS estimated_credits,
    estimated_credits * if(own.date IS NULL, latest.effective_rate, own.effective_rate)
        AS estimated_cost,
    if(own.date IS NULL, latest.currency, own.currency) AS currency
FROM waiting w
LEFT JOIN compute_prices own
    ON own.account_locator = w.account_locator AND own.date = w.start_time::DATE
LEFT JOIN compute_prices latest
    ON latest.account_locator = w.account_locator AND latest.is_latest_rate
