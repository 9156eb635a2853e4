-- Reads for which another read of the same text ended in the 24 hours before they started.
WITH answered AS (
    SELECT
        account_locator, query_id, warehouse_id, query_text, start_time, end_time, compute_credits
    FROM query_history_enriched
    WHERE query_type = 'SELECT'
        AND execution_status = 'SUCCESS'
        AND ran_on_warehouse
        AND query_text <> ''
)
SELECT
    account_locator,
    warehouse_id,
    start_time::DATE AS date,
    count(*) AS reads,
    count(*) FILTER (is_repeat) AS repeats,
    coalesce(sum(compute_credits) FILTER (is_repeat), 0) AS repeat_credits
FROM (
    SELECT *, EXISTS (
        SELECT 1
        FROM answered other
        WHERE other.account_locator = r.account_locator
            AND other.query_text = r.query_text
            AND other.query_id <> r.query_id
            AND other.end_time < r.start_time
            AND other.end_time >= r.start_time - INTERVAL 24 HOUR
    ) AS is_repeat
    FROM answered r
)
GROUP BY ALL
