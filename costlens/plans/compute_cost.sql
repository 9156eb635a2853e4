-- Each query's slice credits at the compute price of its start date.
SELECT
    q.account_locator,
    q.query_id,
    q.start_time,
    q.end_time,
    q.execution_start_time,
    s.credits * p.effective_rate AS compute_cost,
    s.credits AS compute_credits
FROM eligible_history q
JOIN (
    SELECT account_locator, query_id, sum(slice_credits) AS credits FROM metered_slices GROUP BY ALL
) s USING (account_locator, query_id)
JOIN compute_prices p ON p.account_locator = q.account_locator AND p.date = q.start_time::DATE
