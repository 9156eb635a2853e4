-- Stretches of days with one compute price.
WITH marked AS (
    SELECT
        *,
        (date - 1, effective_rate, currency, is_overage_rate)
            IS DISTINCT FROM lag((date, effective_rate, currency, is_overage_rate)) OVER w AS opens
    FROM compute_prices
    LEFT JOIN billable_cloud_services USING (account_locator, date)
    WINDOW w AS (PARTITION BY account_locator ORDER BY date)
)
SELECT
    account_locator,
    valid_from,
    max(date) AS valid_to,
    effective_rate,
    currency,
    is_overage_rate,
    lag(effective_rate) OVER (PARTITION BY account_locator ORDER BY valid_from) AS previous_rate,
    coalesce(sum(compute_credits), 0) AS compute_credits
FROM (
    SELECT
        *, max(date) FILTER (opens) OVER (PARTITION BY account_locator ORDER BY date) AS valid_from
    FROM marked
)
GROUP BY account_locator, valid_from, effective_rate, currency, is_overage_rate
