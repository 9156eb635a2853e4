-- Each finished query with the delivery that brought it and the one that first covered it.
WITH deliveries(number, through) AS (
    VALUES (1, TIMESTAMP '2024-02-01 02:00'), (2, TIMESTAMP '2024-02-15 02:00'), (3, 'infinity')
),
horizons AS (
    SELECT account_locator, number, max(end_time) AS horizon
    FROM utc_metering
    JOIN deliveries ON available_at <= through
    GROUP BY ALL
),
received AS (
    SELECT account_locator, query_id, end_time, min(number) AS received_in
    FROM distinct_history
    JOIN deliveries ON available_at <= through
    WHERE end_time > TIMESTAMP '1970-01-01'
    GROUP BY ALL
)
SELECT
    q.account_locator, query_id, end_time,
    if(min(number) IS NULL, 'held', 'released') AS status,
    received_in,
    min(number) AS released_in
FROM received q
LEFT JOIN horizons h
    ON h.account_locator = q.account_locator AND number >= received_in AND horizon >= end_time
GROUP BY 1, 2, 3, 5
