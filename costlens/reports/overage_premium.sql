-- Hours at overage prices against the regular price of the same day and currency.
SELECT
    h.account_locator,
    warehouse_id,
    date_trunc('month', hour_start)::DATE AS month,
    h.currency,
    count(*) AS hours,
    sum(compute_credits) AS compute_credits,
    sum(warehouse_cost) AS overage_cost,
    sum(warehouse_cost - compute_credits * r.effective_rate) AS premium
FROM warehouse_hour_cost h
JOIN filled_rate_sheet r
    ON r.account_locator = h.account_locator
    AND r.date = hour_start::DATE
    AND r.currency = h.currency
    AND r.usage_type = 'compute'
WHERE is_overage_rate AND warehouse_cost IS NOT NULL AND r.effective_rate IS NOT NULL
GROUP BY ALL
