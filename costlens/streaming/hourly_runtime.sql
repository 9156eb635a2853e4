-- Runs and run time per warehouse-hour.
SELECT
    account_locator,
    warehouse_id,
    hour_start,
    count(*) AS queries,
    sum(to_ms - from_ms)::BIGINT AS run_ms
FROM run_hours
GROUP BY ALL
