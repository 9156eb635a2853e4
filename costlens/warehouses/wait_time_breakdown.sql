-- Time per phase for each warehouse and day.
SELECT
    account_locator,
    warehouse_id,
    start_time::DATE AS date,
    count(*) AS queries,
    count(*) FILTER (queued > 0) AS queued_queries,
    sum(queued)::BIGINT AS queue_ms,
    coalesce(sum(compilation_time), 0)::BIGINT AS compile_ms,
    coalesce(sum(list_external_files_time), 0)::BIGINT AS listing_ms,
    coalesce(sum(transaction_blocked_time), 0)::BIGINT AS blocked_ms,
    coalesce(sum(execution_time), 0)::BIGINT AS execution_ms,
    list(queued ORDER BY queued)[(95 * count(*) + 99) // 100] AS queue_p95_ms,
    list(queued ORDER BY queued)[(99 * count(*) + 99) // 100] AS queue_p99_ms
FROM (
    SELECT
        *,
        coalesce(queued_overload_time, 0) + coalesce(queued_provisioning_time, 0)
            + coalesce(queued_repair_time, 0) AS queued
    FROM distinct_history
)
WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL
GROUP BY ALL
