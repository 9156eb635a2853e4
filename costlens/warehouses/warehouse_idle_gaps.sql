-- The runs that begin after all the warehouse's earlier runs have ended.
SELECT
    account_locator,
    warehouse_id,
    make_timestamp(covered * 1000) AS gap_start,
    make_timestamp(start_ms * 1000) AS gap_end,
    start_ms - covered AS gap_ms,
    query_id AS next_query_id
FROM (
    SELECT *, max(end_ms) OVER (
        PARTITION BY account_locator, warehouse_id
        ORDER BY start_ms, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM runs
)
WHERE covered < start_ms
