-- One row per query and rule that it breaks.
WITH judged AS (
    SELECT
        account_locator,
        query_id,
        copies,
        NOT coalesce(end_time > TIMESTAMP '1970-01-01', false) AS unfinished,
        NOT unfinished AND end_time < start_time AS ends_before_start,
        execution_start_time IS NULL AS null_wait,
        NOT unfinished AND execution_start_time > end_time AS waits_exceed_run,
        warehouse_size IS NOT NULL AND warehouse_id IS NULL AS no_warehouse_id,
        coalesce(credits_used_cloud_services, -1) < 0 AS bad_cloud_credits
    FROM distinct_history
    JOIN (SELECT account_locator, query_id, count(*) AS copies FROM query_history GROUP BY ALL)
        USING (account_locator, query_id)
)
SELECT account_locator, query_id, rule, copies
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (account_locator, query_id, copies))
    INTO NAME rule VALUE is_broken
)
WHERE is_broken
