-- The runs under way at each instant where a run starts or enters an hour.
WITH instants AS (
    SELECT
        account_locator, warehouse_id, hour_start, a.query_id, a.from_ms, count(*) AS under_way
    FROM run_hours a
    JOIN run_hours b USING (account_locator, warehouse_id, hour_start)
    WHERE b.from_ms <= a.from_ms AND a.from_ms < b.to_ms
    GROUP BY ALL
)
SELECT
    account_locator,
    warehouse_id,
    hour_start::DATE AS date,
    count(DISTINCT query_id) AS queries,
    max(under_way) AS peak,
    make_timestamp(1000 * first(from_ms ORDER BY under_way DESC, from_ms)) AS peak_at
FROM instants
GROUP BY ALL
