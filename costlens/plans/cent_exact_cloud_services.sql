-- Each day's cloud-services bill in cents, shared by reported credits; the unreported take a line.
WITH sums AS (
    SELECT
        account_locator,
        start_time::DATE AS date,
        sum((try_cast(credits_used_compute::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT)
            AS compute,
        sum((try_cast(credits_used_cloud_services::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT)
            AS metered
    FROM utc_metering
    GROUP BY 1, 2
),
bills AS (
    SELECT
        d.account_locator, d.date, s.metered,
        coalesce(own.currency, latest.currency) AS currency,
        greatest((10 * s.metered - s.compute + 5) // 10, 0) * (
            try_cast(coalesce(own.effective_rate, latest.effective_rate)::VARCHAR AS DECIMAL(27, 9))
            * 1000000000
        )::HUGEINT AS product
    FROM billable_cloud_services d
    JOIN sums s USING (account_locator, date)
    JOIN cloud_services_prices latest
        ON latest.account_locator = d.account_locator AND latest.is_latest_rate
    LEFT JOIN cloud_services_prices own
        ON own.account_locator = d.account_locator AND own.date = d.date
    WHERE isfinite(d.compute_credits + d.cloud_services_credits) AND product IS NOT NULL
),
reported AS (
    SELECT
        account_locator, start_time::DATE AS date, query_id,
        (try_cast(credits_used_cloud_services::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT
            AS weight
    FROM eligible_history
    WHERE weight > 0
),
payers AS (
    FROM reported
    UNION ALL
    SELECT account_locator, date, NULL, greatest(metered - coalesce(sum(weight), 0), 0) AS rest
    FROM bills LEFT JOIN reported USING (account_locator, date)
    GROUP BY account_locator, date, metered
    HAVING rest > 0 OR count(weight) = 0
),
claims AS (
    SELECT
        account_locator, date, query_id, weight, currency,
        sign(product) AS direction,
        (abs(product) + 5000000000000000) // 10000000000000000 AS bill,
        sum(greatest(weight, 1)) OVER (PARTITION BY account_locator, date) AS total,
        bill * greatest(weight, 1) AS claim
    FROM bills JOIN payers USING (account_locator, date)
)
SELECT
    account_locator, date, query_id,
    weight::BIGINT AS nanocredits,
    currency,
    (direction * bill)::BIGINT AS bill_cents,
    (direction * (claim // total + (
        row_number() OVER (same_day ORDER BY claim % total DESC, query_id NULLS FIRST)
            <= bill - sum(claim // total) OVER same_day
    )::INTEGER))::BIGINT AS cents
FROM claims
WINDOW same_day AS (PARTITION BY account_locator, date)
