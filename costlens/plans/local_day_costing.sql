-- The cost of each query when days, the cut-off and the lookback follow a zone's calendar.
WITH queries AS (
    SELECT
        *,
        timezone(zone, timezone('UTC', start_time))::DATE AS local_date,
        timezone('UTC', timezone(zone, TIMESTAMP '2024-03-01' - INTERVAL 729 DAY)) AS lookback
    FROM distinct_history
    JOIN account_horizons USING (account_locator),
        (VALUES ('America/Los_Angeles'), ('Asia/Almaty')) zones(zone)
    WHERE end_time > TIMESTAMP '1970-01-01'
        AND end_time <= horizon
        AND end_time < timezone('UTC', timezone(zone, TIMESTAMP '2024-03-01'))
),
hours AS (
    SELECT
        zone, account_locator, query_id, warehouse_id, execution_start_time, end_time,
        unnest(range(
            greatest(time_bucket(INTERVAL 1 HOUR, execution_start_time), lookback),
            end_time,
            INTERVAL 1 HOUR
        )) AS hour_start
    FROM queries
    WHERE warehouse_size IS NOT NULL AND execution_start_time IS NOT NULL
),
timed AS (
    SELECT
        *,
        least(epoch_us(end_time) // 1000, epoch_ms(hour_start) + 3600000)
            - greatest(epoch_us(execution_start_time) // 1000, epoch_ms(hour_start)) AS ms
    FROM hours
    JOIN hourly_credits USING (account_locator, warehouse_id, hour_start)
),
charged AS (
    SELECT zone, account_locator, query_id, sum(credits) AS credits, true AS is_metered
    FROM (
        SELECT *, compute_credits * coalesce(ms / nullif(sum(ms) OVER same_hour, 0), 0) AS credits
        FROM timed
        WINDOW same_hour AS (PARTITION BY zone, account_locator, warehouse_id, hour_start)
    )
    GROUP BY ALL
),
parts AS (
    SELECT
        q.zone, q.account_locator, q.query_id, q.local_date,
        if(q.warehouse_size IS NULL, 0, c.credits * p.effective_rate) AS compute_cost,
        if(q.warehouse_size IS NULL, 0, c.credits) AS compute_credits,
        d.billable_credits * q.credits_used_cloud_services
            * if(d.cloud_services_credits = 0, 0, 1 / d.cloud_services_credits) AS cloud_credits,
        coalesce(own.effective_rate, latest.effective_rate) AS cloud_rate,
        coalesce(own.currency, latest.currency) AS currency
    FROM queries q
    LEFT JOIN charged c USING (zone, account_locator, query_id)
    JOIN local_day_credits d USING (zone, account_locator, local_date)
    LEFT JOIN compute_prices p ON p.account_locator = q.account_locator AND p.date = q.local_date
    JOIN cloud_services_prices latest
        ON latest.account_locator = q.account_locator AND latest.is_latest_rate
    LEFT JOIN cloud_services_prices own
        ON own.account_locator = q.account_locator AND own.date = q.local_date
    WHERE q.warehouse_size IS NULL OR (c.is_metered AND p.date IS NOT NULL)
)
SELECT
    zone, account_locator, query_id, local_date,
    compute_cost,
    compute_credits,
    cloud_credits * cloud_rate AS cloud_services_cost,
    cloud_credits AS cloud_services_credits,
    compute_cost + cloud_credits * cloud_rate AS query_cost,
    compute_credits + cloud_credits AS query_credits,
    currency
FROM parts
