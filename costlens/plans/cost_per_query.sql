-- Compute plus the query's part of its start date's billable cloud services.
WITH parts AS (
    SELECT
        q.account_locator, q.query_id, q.start_time, q.end_time, q.execution_start_time,
        q.warehouse_size IS NOT NULL AS ran_on_warehouse,
        if(ran_on_warehouse, c.compute_cost, 0) AS compute_cost,
        if(ran_on_warehouse, c.compute_credits, 0) AS compute_credits,
        d.billable_credits * q.credits_used_cloud_services
            * if(d.cloud_services_credits = 0, 0, 1 / d.cloud_services_credits) AS cloud_credits,
        coalesce(own.effective_rate, latest.effective_rate) AS cloud_rate,
        coalesce(own.currency, latest.currency) AS currency
    FROM eligible_history q
    LEFT JOIN compute_cost c USING (account_locator, query_id)
    JOIN billable_cloud_services d
        ON d.account_locator = q.account_locator AND d.date = q.start_time::DATE
    JOIN cloud_services_prices latest
        ON latest.account_locator = q.account_locator AND latest.is_latest_rate
    LEFT JOIN cloud_services_prices own
        ON own.account_locator = q.account_locator AND own.date = d.date
    WHERE q.warehouse_size IS NULL OR c.start_time IS NOT NULL
)
SELECT
    account_locator, query_id, start_time, end_time, execution_start_time,
    compute_cost,
    compute_credits,
    cloud_credits * cloud_rate AS cloud_services_cost,
    cloud_credits AS cloud_services_credits,
    compute_cost + cloud_credits * cloud_rate AS query_cost,
    compute_credits + cloud_credits AS query_credits,
    ran_on_warehouse,
    currency
FROM parts
