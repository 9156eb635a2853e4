-- Compute credits per warehouse and metered day.
SELECT
    account_locator,
    warehouse_id,
    start_time::DATE AS date,
    coalesce(sum(credits_used_compute), 0) AS credits
FROM utc_metering
GROUP BY ALL
