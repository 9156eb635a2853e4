-- The median run time per GiB of each release, against the release before it.
SELECT
    *,
    lag(release_version) OVER w AS previous_release,
    median_ms_per_gb / lag(median_ms_per_gb) OVER w AS slowdown
FROM (
    SELECT
        account_locator,
        query_type,
        release_version,
        count(*) AS queries,
        min(start_time) AS first_seen,
        median(execution_time / (bytes_scanned / 2 ** 30)) AS median_ms_per_gb
    FROM distinct_history
    WHERE execution_status = 'SUCCESS'
        AND execution_time > 0
        AND bytes_scanned > 0
        AND query_type || release_version IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY account_locator, query_type ORDER BY first_seen, release_version)
