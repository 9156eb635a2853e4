-- Each day's metered compute credits, by where they went.
WITH used AS (
    SELECT
        account_locator, warehouse_id, hour_start, hour_total_ms,
        sum(slice_credits) FILTER (c.start_time IS NOT NULL) AS attributed,
        sum(slice_credits) FILTER (c.start_time IS NULL) AS dropped
    FROM metered_slices
    LEFT JOIN cost_per_query c USING (account_locator, query_id)
    GROUP BY ALL
)
SELECT
    account_locator,
    hour_start::DATE AS date,
    coalesce(sum(compute_credits), 0) AS metered_credits,
    coalesce(sum(attributed), 0) AS attributed_credits,
    coalesce(sum(dropped), 0) AS dropped_credits,
    coalesce(sum(compute_credits) FILTER (coalesce(hour_total_ms, 0) = 0), 0) AS idle_credits
FROM hourly_credits
LEFT JOIN used USING (account_locator, warehouse_id, hour_start)
GROUP BY ALL
