-- Every hour between a warehouse's first and last metered hour in the lookback.
WITH billed AS (
    SELECT
        account_locator, warehouse_id, date_trunc('hour', start_time) AS hour_start,
        coalesce(sum(credits_used_compute), 0) AS credits
    FROM utc_metering
    WHERE warehouse_id IS NOT NULL
        AND start_time >= TIMESTAMP '2024-03-02' - INTERVAL 17520 HOUR
        AND start_time < TIMESTAMP '2024-03-02'
    GROUP BY ALL
)
SELECT
    account_locator,
    warehouse_id,
    hour_start,
    credits IS NOT NULL AS is_metered,
    coalesce(credits, 0) AS compute_credits,
    sum(compute_credits) OVER (
        PARTITION BY account_locator, warehouse_id
        ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING
    ) AS credits_24h
FROM (
    SELECT
        account_locator,
        warehouse_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM billed
    GROUP BY 1, 2
)
LEFT JOIN billed USING (account_locator, warehouse_id, hour_start)
