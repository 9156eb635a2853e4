-- Every warehouse that can be reached from another through common users.
WITH RECURSIVE used AS (
    SELECT DISTINCT account_locator, warehouse_id, user_name
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND warehouse_size IS NOT NULL
),
links AS (
    SELECT DISTINCT account_locator, a.warehouse_id AS peer, b.warehouse_id AS next_peer
    FROM used a JOIN used b USING (account_locator, user_name)
),
peers AS (
    SELECT account_locator, warehouse_id, warehouse_id AS peer FROM used
    UNION
    SELECT account_locator, warehouse_id, next_peer
    FROM peers JOIN links USING (account_locator, peer)
)
SELECT
    account_locator,
    warehouse_id,
    min(peer) AS group_id,
    count(*) AS group_warehouses,
    len(list_distinct(flatten(list(users)))) AS group_users,
    coalesce(sum(credits), 0) AS group_credits
FROM peers
JOIN (SELECT account_locator, warehouse_id AS peer, list(user_name) AS users FROM used GROUP BY ALL)
    USING (account_locator, peer)
LEFT JOIN (
    SELECT account_locator, warehouse_id AS peer, sum(credits_used_compute) AS credits
    FROM warehouse_metering
    GROUP BY ALL
) USING (account_locator, peer)
GROUP BY ALL
