-- Cloud-services credits per day: metered, billable, reported by queries and charged to them.
SELECT
    account_locator,
    date,
    cloud_services_credits AS metered_credits,
    billable_credits,
    coalesce(reported, 0) AS reported_credits,
    coalesce(attributed, 0) AS attributed_credits,
    reported_credits / nullif(metered_credits, 0) AS reported_ratio
FROM billable_cloud_services
FULL JOIN (
    SELECT
        account_locator,
        q.start_time::DATE AS date,
        sum(q.credits_used_cloud_services) AS reported,
        sum(c.cloud_services_credits) AS attributed
    FROM distinct_history q
    LEFT JOIN cost_per_query c USING (account_locator, query_id)
    GROUP BY ALL
) USING (account_locator, date)
