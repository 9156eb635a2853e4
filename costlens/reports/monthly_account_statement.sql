-- A compute line and a cloud-services line per metered day, totalled by month.
WITH lines AS (
    SELECT *, 'compute' AS line, compute_credits AS line_credits
    FROM billable_cloud_services LEFT JOIN compute_prices USING (account_locator, date)
    UNION ALL
    SELECT *, 'cloud services', billable_credits
    FROM billable_cloud_services LEFT JOIN cloud_services_prices USING (account_locator, date)
)
SELECT
    account_locator,
    date_trunc('month', date)::DATE AS month,
    line AS usage_type,
    currency,
    is_overage_rate,
    count(*) AS days,
    sum(line_credits) AS credits,
    sum(line_credits * effective_rate) AS amount
FROM lines
GROUP BY ALL
