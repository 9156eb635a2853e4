-- Bytes moved per account, month, direction and far end.
WITH transfers (account_locator, start_time, direction, cloud, region, volume) AS (
    SELECT
        account_locator, start_time, 'outbound',
        outbound_data_transfer_cloud, outbound_data_transfer_region, outbound_data_transfer_bytes
    FROM distinct_history
    UNION ALL
    SELECT
        account_locator, start_time, 'inbound',
        inbound_data_transfer_cloud, inbound_data_transfer_region, inbound_data_transfer_bytes
    FROM distinct_history
    UNION ALL
    SELECT
        account_locator, start_time, 'function_sent', NULL, NULL, external_function_total_sent_bytes
    FROM distinct_history
    UNION ALL
    SELECT
        account_locator, start_time, 'function_received',
        NULL, NULL, external_function_total_received_bytes
    FROM distinct_history
)
SELECT
    account_locator,
    date_trunc('month', start_time)::DATE AS month,
    direction,
    cloud,
    region,
    count(*) AS queries,
    sum(volume)::BIGINT AS bytes,
    sum(volume) / 2 ** 30 AS gb
FROM transfers
WHERE volume > 0
GROUP BY ALL
