-- History rows with their costs and converted units.
WITH durations AS (
    SELECT
        account_locator, query_id,
        total_elapsed_time, compilation_time, queued_provisioning_time, queued_repair_time,
        queued_overload_time, transaction_blocked_time, list_external_files_time, execution_time
    FROM distinct_history
)
SELECT
    c.* EXCLUDE (start_time, end_time, execution_start_time, ran_on_warehouse, currency),
    c.execution_start_time,
    q.* EXCLUDE (
        account_locator, query_id, available_at, execution_start_time,
        compilation_time, queued_provisioning_time, queued_repair_time, queued_overload_time,
        transaction_blocked_time, list_external_files_time, execution_time
    ),
    ms.* EXCLUDE (account_locator, query_id),
    c.ran_on_warehouse,
    q.bytes_scanned / 2 ** 30 AS data_scanned_gb,
    q.bytes_scanned / 2 ** 30 * q.percentage_scanned_from_cache AS data_scanned_from_cache_gb,
    q.bytes_spilled_to_local_storage / 2 ** 30 AS data_spilled_to_local_storage_gb,
    q.bytes_spilled_to_remote_storage / 2 ** 30 AS data_spilled_to_remote_storage_gb,
    q.bytes_sent_over_the_network / 2 ** 30 AS data_sent_over_the_network_gb,
    s.* EXCLUDE (account_locator, query_id),
    c.currency
FROM cost_per_query c
JOIN distinct_history q USING (account_locator, query_id)
JOIN (SELECT account_locator, query_id, COLUMNS('.*_time') AS '\0_ms' FROM durations) ms
    USING (account_locator, query_id)
JOIN (SELECT account_locator, query_id, COLUMNS('.*_time') / 1000 AS '\0_s' FROM durations) s
    USING (account_locator, query_id)
