-- The accounts that have a history database, with the extent of their history.
SELECT
    account_locator,
    count(query_id) AS queries,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM (
    SELECT DISTINCT replace(database_name, '_OPSDBA', '') AS account_locator
    FROM database_catalog
    WHERE suffix(database_name, '_OPSDBA')
)
LEFT JOIN distinct_history USING (account_locator)
WHERE account_locator <> ''
GROUP BY ALL
