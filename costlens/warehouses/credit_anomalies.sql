-- Each warehouse-day against the metered days among the 28 before it.
SELECT *, coalesce(compute_credits > upper_limit + 0.000001, false) AS is_anomaly
FROM (
    SELECT
        d.account_locator,
        d.warehouse_id,
        d.date,
        d.credits AS compute_credits,
        count(b.date) AS baseline_days,
        if(count(b.date) >= 7, median(b.credits), NULL) AS baseline_median,
        if(count(b.date) >= 7, median(b.credits) + 5 * mad(b.credits), NULL) AS upper_limit
    FROM daily_warehouse_credits d
    LEFT JOIN daily_warehouse_credits b
        ON b.account_locator = d.account_locator
        AND b.warehouse_id = d.warehouse_id
        AND b.date BETWEEN d.date - 28 AND d.date - 1
    WHERE d.warehouse_id IS NOT NULL
    GROUP BY ALL
)
