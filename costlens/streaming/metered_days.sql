-- Billable cloud services per day, with the end of the day's last metered hour.
SELECT *
FROM billable_cloud_services
JOIN (
    SELECT account_locator, start_time::DATE AS date, max(end_time) AS metered_through
    FROM utc_metering
    GROUP BY ALL
) USING (account_locator, date)
