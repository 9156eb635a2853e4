-- The part of each run in each clock hour that it overlaps.
SELECT
    account_locator,
    warehouse_id,
    query_id,
    make_timestamp(hour_ms * 1000) AS hour_start,
    greatest(start_ms, hour_ms) AS from_ms,
    least(end_ms, hour_ms + 3600000) AS to_ms
FROM (SELECT *, unnest(range(start_ms - start_ms % 3600000, end_ms, 3600000)) AS hour_ms FROM runs)
