-- Each query's cents of both bills; what no query pays for stands under a null query.
SELECT
    account_locator, query_id, currency,
    sum(compute)::BIGINT AS compute_cents,
    sum(cloud)::BIGINT AS cloud_services_cents,
    sum(compute + cloud)::BIGINT AS query_cents
FROM (
    SELECT account_locator, query_id, currency, cents AS compute, 0 AS cloud FROM cent_exact_bill
    UNION ALL
    SELECT account_locator, query_id, currency, 0, cents FROM cent_exact_cloud_services
)
GROUP BY 1, 2, 3
