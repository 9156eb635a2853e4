-- The end of each account's last metered hour.
SELECT account_locator, max(end_time) AS horizon FROM utc_metering GROUP BY ALL
