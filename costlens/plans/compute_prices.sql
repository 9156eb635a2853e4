-- The compute price per account and day.
SELECT * FROM daily_rates WHERE service_type = 'WAREHOUSE_METERING' AND usage_type = 'compute'
