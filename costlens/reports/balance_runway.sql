-- Each day's balance over the mean daily compute cost of the week up to it.
SELECT
    *,
    CASE
        WHEN remaining_balance <= 0 THEN 0
        WHEN daily_burn > 0 THEN remaining_balance / daily_burn
    END AS days_left
FROM (
    SELECT date, b.currency, remaining_balance, coalesce(sum(warehouse_cost), 0) / 7 AS daily_burn
    FROM balance_overage b
    LEFT JOIN warehouse_hour_cost h
        ON h.currency = b.currency AND hour_start::DATE BETWEEN date - 6 AND date
    GROUP BY ALL
)
