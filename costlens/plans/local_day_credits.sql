-- Credits per account and local day, and the cloud services beyond a tenth of compute.
SELECT
    zone,
    account_locator,
    local_date,
    (epoch(timezone(zone, (local_date + 1)::TIMESTAMP))
        - epoch(timezone(zone, local_date::TIMESTAMP))) / 3600 AS day_hours,
    sum(credits_used_compute) AS compute_credits,
    sum(credits_used_cloud_services) AS cloud_services_credits,
    CASE
        WHEN cloud_services_credits < 0.1 * compute_credits THEN 0
        ELSE cloud_services_credits - 0.1 * compute_credits
    END AS billable_credits
FROM (
    SELECT *, timezone(zone, timezone('UTC', start_time))::DATE AS local_date
    FROM utc_metering, (VALUES ('America/Los_Angeles'), ('Asia/Almaty')) zones(zone)
)
GROUP BY 1, 2, 3
