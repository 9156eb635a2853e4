-- The costed builds of each table that ended after the last read of it began.
WITH last_reads AS (
    SELECT account_locator, input AS table_name, max(start_time) AS last_read
    FROM (SELECT * RENAME (table_name AS output), unnest(inputs) AS input FROM query_tables)
    WHERE input IS DISTINCT FROM output
    GROUP BY ALL
)
SELECT
    account_locator,
    table_name,
    last_read,
    max(end_time) AS last_built,
    count(*) AS unread_builds,
    coalesce(sum(query_credits), 0) AS unread_credits
FROM query_tables
JOIN cost_per_query USING (account_locator, query_id)
LEFT JOIN last_reads USING (account_locator, table_name)
WHERE table_name IS NOT NULL AND (last_read IS NULL OR end_time > last_read)
GROUP BY ALL
