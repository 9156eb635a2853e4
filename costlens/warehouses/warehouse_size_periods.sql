-- Stretches of a warehouse's queries with one name and size.
WITH marked AS (
    SELECT
        *,
        (warehouse_name, warehouse_size)
            IS DISTINCT FROM lag((warehouse_name, warehouse_size)) OVER w AS opens
    FROM distinct_history
    WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL
    WINDOW w AS (PARTITION BY account_locator, warehouse_id ORDER BY start_time, query_id)
)
SELECT
    account_locator,
    warehouse_id,
    period,
    warehouse_name,
    warehouse_size,
    min(start_time) AS valid_from,
    lead(min(start_time)) OVER (PARTITION BY account_locator, warehouse_id ORDER BY period)
        AS valid_to,
    count(*) AS queries
FROM (
    SELECT *, count(*) FILTER (opens) OVER w AS period
    FROM marked
    WINDOW w AS (PARTITION BY account_locator, warehouse_id ORDER BY start_time, query_id)
)
GROUP BY 1, 2, 3, 4, 5
