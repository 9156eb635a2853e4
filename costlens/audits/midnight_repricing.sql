-- Queries with a metered hour outside their start date, at the price of each hour's own date.
SELECT
    c.account_locator,
    c.query_id,
    count(DISTINCT s.hour_start::DATE) AS days,
    c.compute_credits,
    c.compute_cost,
    sum(s.slice_credits * if(run.date IS NULL, own.effective_rate, run.effective_rate))
        AS repriced_cost
FROM compute_cost c
JOIN metered_slices s USING (account_locator, query_id)
JOIN compute_prices own ON own.account_locator = c.account_locator AND own.date = c.start_time::DATE
LEFT JOIN compute_prices run
    ON run.account_locator = c.account_locator
    AND run.date = s.hour_start::DATE
    AND run.currency IS NOT DISTINCT FROM own.currency
GROUP BY ALL
HAVING bool_or(s.hour_start::DATE <> c.start_time::DATE)
