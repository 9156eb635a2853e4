-- The metered slices at the compute price of their query's start date.
SELECT
    s.account_locator,
    s.query_id,
    s.hour_start,
    s.warehouse_id,
    p.effective_rate AS compute_rate,
    s.slice_credits,
    s.slice_credits * p.effective_rate AS slice_cost,
    h.compute_credits * p.effective_rate AS hour_cost
FROM metered_slices s
JOIN hourly_credits h USING (account_locator, warehouse_id, hour_start)
JOIN distinct_history q USING (account_locator, query_id)
JOIN compute_prices p ON p.account_locator = s.account_locator AND p.date = q.start_time::DATE
