-- The first hour at which a warehouse's credits for the month reach each quota.
WITH running AS (
    SELECT
        *,
        date_trunc('month', start_time)::DATE AS month,
        sum(coalesce(credits_used_compute, 0))
            OVER (PARTITION BY account_locator, warehouse_id, month ORDER BY start_time) AS credits
    FROM utc_metering
    WHERE warehouse_id IS NOT NULL
)
SELECT DISTINCT ON (account_locator, warehouse_id, month, quota)
    account_locator, warehouse_id, month, quota, start_time AS reached_at, credits
FROM running
JOIN (VALUES (10), (100), (1000)) quotas (quota) ON credits >= quota - 0.000001
ORDER BY start_time
