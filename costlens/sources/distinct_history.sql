-- One row per query, with times as UTC wall-clock timestamps and the start of execution.
SELECT DISTINCT
    * REPLACE (
        make_timestamp(epoch_us(start_time)) AS start_time,
        make_timestamp(epoch_us(end_time)) AS end_time,
        make_timestamp(epoch_us(available_at)) AS available_at
    ),
    make_timestamp(epoch_us(query_history.start_time) + 1000 * (
        compilation_time + list_external_files_time
        + queued_overload_time + queued_provisioning_time + queued_repair_time
    )) AS execution_start_time
FROM query_history
