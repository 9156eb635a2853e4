-- The ten costliest queries per account, currency and day.
SELECT
    account_locator,
    currency,
    start_time::DATE AS date,
    (row_number() OVER (
        PARTITION BY account_locator, currency, date ORDER BY round(query_cost, 6) DESC, query_id
    ))::INT AS position,
    query_id,
    user_name,
    warehouse_name,
    query_text,
    query_cost
FROM query_history_enriched
WHERE query_cost IS NOT NULL
QUALIFY position <= 10
