-- Every metered warehouse-hour at its day's compute price.
SELECT
    h.*,
    p.effective_rate,
    p.currency,
    p.is_overage_rate,
    h.compute_credits * p.effective_rate AS warehouse_cost
FROM hourly_credits h
LEFT JOIN compute_prices p ON p.account_locator = h.account_locator AND p.date = h.hour_start::DATE
