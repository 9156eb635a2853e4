-- The queries that ended before the reporting date and within their account's metering.
SELECT *
FROM distinct_history q
WHERE end_time > TIMESTAMP '1970-01-01'
    AND end_time < TIMESTAMP '2024-03-01'
    AND end_time <= (
        SELECT max(m.end_time) FROM utc_metering m WHERE m.account_locator = q.account_locator
    )
