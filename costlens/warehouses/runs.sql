-- The queries that ran for some time on a known warehouse, with their bounds in milliseconds.
SELECT *, epoch_us(execution_start_time) // 1000 AS start_ms, epoch_us(end_time) // 1000 AS end_ms
FROM distinct_history
WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL AND start_ms < end_ms
