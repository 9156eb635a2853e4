-- The price that applies per account, day and service.
SELECT
    account_locator,
    date,
    base_usage_type AS usage_type,
    service_type,
    effective_rate,
    currency,
    is_overage_rate,
    date = max(date) OVER (PARTITION BY account_locator, service_type, base_usage_type)
        AS is_latest_rate
FROM (
    SELECT DISTINCT ON (account_locator, date, service_type, base_usage_type) *
    FROM price_candidates
    ORDER BY match_balance DESC, usage_type
)
