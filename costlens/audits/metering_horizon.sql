-- Each account's queries, counted by the first thing that keeps them from being costed.
WITH classed AS (
    SELECT
        account_locator,
        horizon,
        CASE
            WHEN query_id IS NULL THEN NULL
            WHEN end_time IS NULL OR end_time <= TIMESTAMP '1970-01-01' THEN 'unfinished'
            WHEN end_time >= TIMESTAMP '2024-03-01' THEN 'too_recent'
            WHEN end_time <= horizon THEN 'ready'
            ELSE 'awaiting_metering'
        END AS state
    FROM distinct_history
    FULL JOIN account_horizons USING (account_locator)
)
SELECT
    account_locator,
    horizon,
    count(*) FILTER (state = 'unfinished') AS unfinished,
    count(*) FILTER (state = 'too_recent') AS too_recent,
    count(*) FILTER (state = 'awaiting_metering') AS awaiting_metering,
    count(*) FILTER (state = 'ready') AS ready
FROM classed
GROUP BY ALL
