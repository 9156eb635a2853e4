-- The queries without a cost, each with the first reason that applies.
SELECT
    account_locator,
    query_id,
    start_time,
    CASE
        WHEN end_time IS NULL OR end_time <= TIMESTAMP '1970-01-01' THEN 'unfinished'
        WHEN end_time >= TIMESTAMP '2024-03-01' THEN 'too_recent'
        WHEN horizon IS NULL THEN 'no_metering'
        WHEN end_time > horizon THEN 'past_horizon'
        WHEN on_warehouse AND execution_start_time IS NULL THEN 'null_wait'
        WHEN on_warehouse AND sliced IS NULL THEN 'no_slice'
        WHEN on_warehouse AND metered IS NULL THEN 'unmetered_hours'
        WHEN on_warehouse AND priced IS NULL THEN 'no_compute_price'
        WHEN billed IS NULL THEN 'unmetered_day'
        ELSE 'no_cloud_price'
    END AS reason
FROM (
    SELECT *, start_time::DATE AS date, warehouse_size IS NOT NULL AS on_warehouse
    FROM distinct_history
    ANTI JOIN cost_per_query USING (account_locator, query_id)
)
LEFT JOIN account_horizons USING (account_locator)
NATURAL LEFT JOIN (SELECT DISTINCT account_locator, query_id, true AS sliced FROM query_hour_slices)
NATURAL LEFT JOIN (SELECT DISTINCT account_locator, query_id, true AS metered FROM metered_slices)
NATURAL LEFT JOIN (SELECT account_locator, date, true AS priced FROM compute_prices)
NATURAL LEFT JOIN (SELECT account_locator, date, true AS billed FROM billable_cloud_services)
