-- Every day of an account and currency, against all its days with queries.
WITH days AS (
    SELECT
        account_locator, currency, start_time::DATE AS day, count(*) AS n, sum(query_cost) AS cost
    FROM cost_per_query
    GROUP BY ALL
),
calendar AS (
    SELECT
        account_locator,
        currency,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM days
    GROUP BY 1, 2
)
SELECT
    c.*,
    coalesce(sum(n) FILTER (day = date), 0)::BIGINT AS queries,
    coalesce(sum(cost) FILTER (day = date), 0) AS day_cost,
    coalesce(sum(cost) FILTER (day >= date - 6), 0) AS cost_7d,
    coalesce(sum(cost) FILTER (day >= date_trunc('month', date)), 0) AS month_to_date_cost
FROM calendar c
JOIN days d
    ON d.account_locator = c.account_locator
    AND d.currency IS NOT DISTINCT FROM c.currency
    AND day <= date
GROUP BY ALL
