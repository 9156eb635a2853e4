-- Each field of each day comes from the nearest published day, earlier days before later ones.
WITH ranges AS (
    SELECT
        account_locator,
        greatest(min(date), (SELECT min(date) FROM balance_overage), DATE '2018-01-01') AS first_day
    FROM rate_sheet
    GROUP BY ALL
),
published AS (
    SELECT DISTINCT ON (account_locator, usage_type, date) *
    FROM rate_sheet JOIN ranges USING (account_locator)
    WHERE date BETWEEN first_day AND DATE '2024-03-01'
    ORDER BY effective_rate DESC NULLS LAST, service_type DESC NULLS LAST, currency DESC NULLS LAST
),
offers AS (
    SELECT *, (date > day, abs(day - date)) AS remoteness
    FROM (
        SELECT *, unnest(generate_series(first_day, DATE '2024-03-01', INTERVAL 1 DAY))::DATE AS day
        FROM published
    )
)
SELECT
    account_locator,
    day AS date,
    usage_type,
    arg_min(service_type, remoteness) AS service_type,
    arg_min(effective_rate, remoteness) AS effective_rate,
    arg_min(currency, remoteness) AS currency,
    arg_min(offers.date, remoteness) FILTER (effective_rate IS NOT NULL) AS rate_date
FROM offers
GROUP BY account_locator, day, usage_type
