-- Each written table's credits, plus those of every table that it can be traced back to.
WITH RECURSIVE builds AS (
    SELECT * FROM query_tables JOIN cost_per_query USING (account_locator, query_id)
),
written AS (
    SELECT account_locator, table_name, coalesce(sum(query_credits), 0) AS credits
    FROM builds
    WHERE table_name IS NOT NULL
    GROUP BY ALL
),
edges AS (SELECT DISTINCT account_locator, table_name, unnest(inputs) AS input FROM builds),
traced AS (
    SELECT account_locator, table_name, table_name AS origin FROM written
    UNION
    SELECT t.account_locator, t.table_name, e.input
    FROM traced t
    JOIN edges e ON e.account_locator = t.account_locator AND e.table_name = t.origin
)
SELECT
    t.account_locator,
    t.table_name,
    sum(credits) FILTER (origin = t.table_name) AS own_credits,
    count(*) - 1 AS upstream_tables,
    sum(credits) AS total_credits
FROM traced t
LEFT JOIN written w ON w.account_locator = t.account_locator AND w.table_name = t.origin
GROUP BY ALL
