-- Busy time is what each run adds beyond the end of the runs that began before it.
WITH used AS (
    SELECT
        account_locator, warehouse_id, hour_start,
        count(*) AS n,
        sum(to_ms - from_ms) AS run,
        sum(greatest(to_ms - greatest(from_ms, covered), 0)) AS busy
    FROM (
        SELECT *, max(to_ms) OVER (
            PARTITION BY account_locator, warehouse_id, hour_start
            ORDER BY from_ms, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered
        FROM run_hours
    )
    GROUP BY ALL
),
billed AS (
    SELECT
        account_locator, warehouse_id, date_trunc('hour', start_time) AS hour_start,
        sum(credits_used_compute) AS compute_credits
    FROM utc_metering
    WHERE warehouse_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_locator,
    warehouse_id,
    hour_start,
    coalesce(n, 0) AS queries,
    coalesce(run, 0)::BIGINT AS query_ms,
    coalesce(busy, 0)::BIGINT AS busy_ms,
    busy_ms / 3600000 AS utilization,
    compute_credits
FROM used
FULL JOIN billed USING (account_locator, warehouse_id, hour_start)
