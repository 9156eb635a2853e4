-- Each costed query with the totals and the rate of its start date.
SELECT
    c.account_locator,
    c.query_id,
    d.date,
    q.credits_used_cloud_services,
    d.cloud_services_credits AS day_cloud_credits,
    d.billable_credits AS day_billable_credits,
    coalesce(own.effective_rate, latest.effective_rate) AS cloud_rate,
    c.cloud_services_credits,
    c.cloud_services_cost,
    c.currency
FROM cost_per_query c
JOIN distinct_history q USING (account_locator, query_id)
JOIN billable_cloud_services d
    ON d.account_locator = c.account_locator AND d.date = c.start_time::DATE
JOIN cloud_services_prices latest
    ON latest.account_locator = c.account_locator AND latest.is_latest_rate
LEFT JOIN cloud_services_prices own ON own.account_locator = c.account_locator AND own.date = d.date
