-- Daily credits per account, and the cloud services beyond a tenth of compute.
SELECT
    account_locator,
    start_time::DATE AS date,
    sum(credits_used_compute) AS compute_credits,
    sum(credits_used_cloud_services) AS cloud_services_credits,
    CASE
        WHEN cloud_services_credits < 0.1 * compute_credits THEN 0
        ELSE cloud_services_credits - 0.1 * compute_credits
    END AS billable_credits
FROM utc_metering
GROUP BY 1, 2
