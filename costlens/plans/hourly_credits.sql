-- Compute credits per warehouse and metered hour.
SELECT
    account_locator,
    warehouse_id,
    start_time AS hour_start,
    sum(credits_used_compute) AS compute_credits
FROM utc_metering
GROUP BY ALL
