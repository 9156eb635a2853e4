-- Compute per warehouse, size and kind of spill.
SELECT
    *,
    compute_credits / nullif(
        sum(compute_credits) OVER (PARTITION BY account_locator, warehouse_id, warehouse_size), 0
    ) AS credit_share
FROM (
    SELECT
        account_locator,
        warehouse_id,
        warehouse_size,
        CASE
            WHEN bytes_spilled_to_remote_storage > 0 THEN 'remote'
            WHEN bytes_spilled_to_local_storage > 0 THEN 'local'
            ELSE 'none'
        END AS spill,
        count(*) AS queries,
        coalesce(sum(data_spilled_to_local_storage_gb), 0) AS local_gb,
        coalesce(sum(data_spilled_to_remote_storage_gb), 0) AS remote_gb,
        coalesce(sum(compute_credits), 0) AS compute_credits
    FROM query_history_enriched
    WHERE ran_on_warehouse
    GROUP BY ALL
)
