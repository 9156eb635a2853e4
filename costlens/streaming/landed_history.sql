-- Every query once.
SELECT account_locator, query_id, query_text, warehouse_id, start_time, end_time, available_at
FROM distinct_history
