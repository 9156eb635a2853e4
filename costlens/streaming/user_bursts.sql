-- A user's queries, split wherever one starts more than 30 minutes after the one before.
WITH marked AS (
    SELECT *, start_time > lag(start_time) OVER w + INTERVAL 30 MINUTE AS opens
    FROM distinct_history
    WHERE user_name IS NOT NULL
    WINDOW w AS (PARTITION BY account_locator, user_name ORDER BY start_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS burst
    FROM marked
    WINDOW w AS (PARTITION BY account_locator, user_name ORDER BY start_time)
)
SELECT
    account_locator,
    user_name,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(*) AS queries,
    coalesce(sum(execution_time), 0)::BIGINT AS execution_ms,
    coalesce(sum(credits_used_cloud_services), 0) AS reported_credits
FROM numbered
GROUP BY account_locator, user_name, burst
