-- Pruning, caching and full scans per schema.
SELECT
    account_locator,
    database_name,
    schema_name,
    count(*) AS queries,
    coalesce(sum(data_scanned_gb), 0) AS scanned_gb,
    coalesce(sum(data_scanned_from_cache_gb), 0) / nullif(sum(data_scanned_gb), 0) AS cache_ratio,
    sum(partitions_scanned) / sum(partitions_total) AS partition_ratio,
    count(*) FILTER (is_full) AS full_scans,
    coalesce(sum(compute_credits) FILTER (is_full), 0) AS full_scan_credits
FROM (
    SELECT *, partitions_total BETWEEN 2 AND partitions_scanned AS is_full
    FROM query_history_enriched
)
WHERE partitions_total > 0 AND partitions_scanned IS NOT NULL
GROUP BY ALL
