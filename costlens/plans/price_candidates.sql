-- Every filled price, and whether its kind matches the state of the balance on its day.
SELECT
    p.account_locator,
    p.date,
    p.usage_type,
    replace(p.usage_type, 'overage-', '') AS base_usage_type,
    p.service_type,
    p.effective_rate,
    p.currency,
    starts_with(p.usage_type, 'overage-') AS is_overage_rate,
    is_overage_rate = coalesce(
        b.is_in_overage, (SELECT is_in_overage FROM balance_overage WHERE is_latest), false
    ) AS match_balance
FROM filled_rate_sheet p
LEFT JOIN balance_overage b USING (date)
