-- The cents of each month by the role of the query that pays them; idle hours have their own line.
SELECT
    account_locator,
    date_trunc('month', hour_start)::DATE AS month,
    currency,
    query_id IS NULL AS is_idle,
    role_name,
    sum(slice_ms)::BIGINT AS run_ms,
    sum(cents)::BIGINT AS cents
FROM cent_exact_bill
LEFT JOIN distinct_history USING (account_locator, query_id)
GROUP BY ALL
