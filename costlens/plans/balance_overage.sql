-- The balance of each day's newest contract.
SELECT
    date,
    contract_number,
    currency,
    total AS remaining_balance,
    total < 0 AS is_in_overage,
    date = max(date) OVER () AS is_latest
FROM (
    SELECT DISTINCT ON (date)
        *,
        free_usage_balance + capacity_balance
            + on_demand_consumption_balance + rollover_balance AS total
    FROM remaining_balance
    WHERE date <= DATE '2024-03-01'
    ORDER BY date, contract_number DESC NULLS FIRST, total NULLS LAST, currency NULLS LAST
)
