-- Every stretch between two edges of an hour's runs, with the users who cover it.
WITH slices AS (
    SELECT h.*, r.user_name FROM run_hours h JOIN runs r USING (account_locator, query_id)
),
stretches AS (
    SELECT *, lead(edge) OVER (
        PARTITION BY account_locator, warehouse_id, hour_start ORDER BY edge
    ) - edge AS ms
    FROM (
        SELECT DISTINCT account_locator, warehouse_id, hour_start, unnest([from_ms, to_ms]) AS edge
        FROM slices
    )
),
covered AS (
    SELECT
        account_locator, warehouse_id, hour_start, user_name, ms,
        count(*) AS running,
        count(*) OVER (PARTITION BY account_locator, warehouse_id, hour_start, edge) AS users
    FROM stretches NATURAL JOIN slices
    WHERE from_ms <= edge AND edge < to_ms
    GROUP BY account_locator, warehouse_id, hour_start, edge, ms, user_name
),
hours AS (
    SELECT
        account_locator, warehouse_id, hour_start, query_ms, busy_ms,
        coalesce(compute_credits, 0) AS credits
    FROM warehouse_utilization
)
SELECT
    account_locator,
    warehouse_id,
    date_trunc('month', hour_start)::DATE AS month,
    user_name,
    sum(ms * running)::BIGINT AS run_ms,
    sum(if(users = 1, ms, 0))::BIGINT AS sole_ms,
    sum(credits * ms * running / query_ms) AS attributed_credits,
    sum(credits * if(users = 1, ms, 0) / busy_ms) AS avoidable_credits
FROM covered NATURAL JOIN hours
GROUP BY ALL
