-- Each warehouse-week against the week before it.
WITH weeks AS (
    SELECT
        account_locator, warehouse_id, currency, date_trunc('week', hour_start)::DATE AS week,
        sum(compute_credits) AS credits, sum(warehouse_cost) AS cost, cost / credits AS price
    FROM warehouse_hour_cost
    WHERE warehouse_cost IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING credits > 0
)
SELECT * REPLACE (
    if(abs(usage_effect) < 0.000001, 0, usage_effect) AS usage_effect,
    if(abs(price_effect) < 0.000001, 0, price_effect) AS price_effect
)
FROM (
    SELECT
        w.* EXCLUDE (price),
        p.cost AS previous_cost,
        (w.credits - p.credits) * p.price AS usage_effect,
        (w.price - p.price) * w.credits AS price_effect
    FROM weeks w
    JOIN weeks p
        ON p.account_locator = w.account_locator
        AND p.warehouse_id = w.warehouse_id
        AND p.currency IS NOT DISTINCT FROM w.currency
        AND p.week = w.week - 7
)
