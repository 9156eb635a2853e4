-- Every billing row judged by every check of its table.
WITH verdicts AS (
    SELECT
        'metering_not_hourly' AS check_name,
        list(
            start_time <> date_trunc('hour', start_time) OR end_time <> start_time + INTERVAL 1 HOUR
        ) AS fails
    FROM utc_metering
    UNION ALL
    SELECT 'metering_no_warehouse', list(warehouse_id IS NULL) FROM utc_metering
    UNION ALL
    SELECT
        'metering_bad_credits',
        list((credits_used_compute >= 0 AND credits_used_cloud_services >= 0) IS NOT TRUE)
    FROM utc_metering
    UNION ALL
    SELECT 'metering_shared_key', list(n > 1)
    FROM (
        SELECT count(*) OVER (PARTITION BY account_locator, warehouse_id, start_time) AS n
        FROM utc_metering
    )
    UNION ALL
    SELECT 'rate_incomplete', list(service_type || currency IS NULL OR effective_rate IS NULL)
    FROM rate_sheet
    UNION ALL
    SELECT 'rate_shared_key', list(n > 1)
    FROM (
        SELECT count(*) OVER (PARTITION BY account_locator, date, usage_type) AS n FROM rate_sheet
    )
    UNION ALL
    SELECT
        'balance_incomplete',
        list(
            contract_number + free_usage_balance + capacity_balance
            + on_demand_consumption_balance + rollover_balance IS NULL
        )
    FROM remaining_balance
    UNION ALL
    SELECT 'balance_shared_key', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY date, contract_number) AS n FROM remaining_balance)
)
SELECT
    check_name,
    coalesce(len(fails), 0) AS rows_checked,
    coalesce(list_sum(fails::INT[]), 0)::BIGINT AS rows_failed
FROM verdicts
