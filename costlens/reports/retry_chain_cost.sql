-- Runs of queries in which a session repeats the statement that has just failed.
WITH marked AS (
    SELECT
        q.*,
        c.query_credits,
        execution_status IN ('FAIL', 'INCIDENT') AS failed,
        (lag(failed) OVER w AND lag(query_text) OVER w = query_text) IS NOT TRUE AS opens,
        row_number() OVER w AS n
    FROM distinct_history q
    LEFT JOIN cost_per_query c USING (account_locator, query_id)
    WHERE session_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_locator, session_id ORDER BY q.start_time, query_id)
)
SELECT
    account_locator,
    first(query_id ORDER BY n) AS first_query_id,
    session_id,
    count(*) AS attempts,
    last(execution_status ORDER BY n) AS final_status,
    coalesce(sum(query_credits) FILTER (failed), 0) AS wasted_credits
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_locator, session_id ORDER BY n) AS chain
    FROM marked
)
GROUP BY account_locator, session_id, chain
HAVING attempts > 1
