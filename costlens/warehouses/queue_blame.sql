-- Every run paired with every overload wait of another run that it overlaps.
SELECT
    account_locator,
    warehouse_id,
    r.user_name,
    count(DISTINCT r.query_id) AS blocking_queries,
    sum(least(r.end_ms, w.start_ms) - greatest(r.start_ms, w.queued_ms))::BIGINT AS blame_ms
FROM runs r
JOIN (
    SELECT *, start_ms - queued_overload_time AS queued_ms FROM runs WHERE queued_overload_time > 0
) w USING (account_locator, warehouse_id)
WHERE r.query_id <> w.query_id AND r.start_ms < w.start_ms AND w.queued_ms < r.end_ms
GROUP BY ALL
