-- Where and when each query ran.
SELECT
    account_locator, query_id, warehouse_id, start_time, end_time, execution_start_time,
    warehouse_size IS NOT NULL AS ran_on_warehouse
FROM distinct_history
