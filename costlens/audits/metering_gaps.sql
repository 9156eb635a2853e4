-- Stretches of consecutive hours with slices but without metering.
SELECT
    account_locator,
    warehouse_id,
    min(hour_start) AS gap_start,
    max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(DISTINCT hour_start) AS hours,
    count(DISTINCT query_id) AS queries,
    sum(slice_ms)::BIGINT AS run_ms
FROM (
    SELECT *, hour_start - to_hours(dense_rank() OVER w) AS stretch
    FROM query_hour_slices
    ANTI JOIN hourly_credits USING (account_locator, warehouse_id, hour_start)
    WHERE warehouse_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_locator, warehouse_id ORDER BY hour_start)
)
GROUP BY account_locator, warehouse_id, stretch
