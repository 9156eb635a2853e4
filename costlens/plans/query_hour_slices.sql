-- One row per warehouse query and clock hour, with its share of the warehouse-hour.
WITH hours AS (
    SELECT
        account_locator, query_id, warehouse_id, execution_start_time, end_time,
        unnest(range(
            greatest(
                time_bucket(INTERVAL 1 HOUR, execution_start_time),
                TIMESTAMP '2024-03-01' - INTERVAL 729 DAY
            ),
            end_time,
            INTERVAL 1 HOUR
        )) AS hour_start
    FROM eligible_history
    WHERE warehouse_size IS NOT NULL AND execution_start_time IS NOT NULL
),
timed AS (
    SELECT
        account_locator, query_id, hour_start, warehouse_id,
        least(epoch_us(end_time) // 1000, epoch_ms(hour_start) + 3600000)
            - greatest(epoch_us(execution_start_time) // 1000, epoch_ms(hour_start)) AS slice_ms
    FROM hours
)
SELECT
    *,
    (sum(slice_ms) OVER (PARTITION BY account_locator, warehouse_id, hour_start))::BIGINT
        AS hour_total_ms,
    coalesce(slice_ms / nullif(hour_total_ms, 0), 0) AS share
FROM timed
