-- Every pause under every delay, priced at the size of the warehouse's latest query.
WITH latest AS (
    SELECT DISTINCT ON (account_locator, warehouse_id)
        account_locator,
        warehouse_id,
        2 ** (list_position(
            ['x-small', 'small', 'medium', 'large', 'x-large']
                || [multiple || 'x-large' FOR multiple IN range(2, 7)],
            lower(trim(warehouse_size))
        ) - 1) AS credits_per_hour
    FROM distinct_history
    WHERE warehouse_size IS NOT NULL
    ORDER BY start_time DESC, warehouse_size DESC
)
SELECT
    account_locator,
    warehouse_id,
    delay_s,
    count(*) AS pauses,
    count(*) FILTER (gap_ms > 1000 * delay_s) AS resumes,
    sum(least(gap_ms, 1000 * delay_s))::BIGINT AS idle_ms,
    sum(least(gap_ms, 1000 * delay_s) / 3600000 * credits_per_hour) AS idle_credits
FROM (SELECT *, unnest([60, 120, 300, 600, 1800]) AS delay_s FROM warehouse_idle_gaps)
JOIN latest USING (account_locator, warehouse_id)
GROUP BY ALL
