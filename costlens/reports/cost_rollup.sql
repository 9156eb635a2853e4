-- Every query counted once at each of the four levels.
SELECT
    ['organization', 'account', 'database', 'schema'][depth] AS level,
    currency,
    if(depth > 1, q.account_locator, NULL) AS account_locator,
    if(depth > 2, q.database_name, NULL) AS database_name,
    if(depth > 3, q.schema_name, NULL) AS schema_name,
    count(*) AS queries,
    count(DISTINCT (q.account_locator, user_name)) FILTER (user_name IS NOT NULL) AS users,
    coalesce(sum(query_credits), 0) AS query_credits,
    coalesce(sum(query_cost), 0) AS query_cost
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM query_history_enriched) q
GROUP BY 1, 2, 3, 4, 5
