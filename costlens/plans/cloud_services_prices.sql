-- The cloud-services price per account and day.
SELECT * FROM daily_rates WHERE service_type = 'CLOUD_SERVICES' AND usage_type = 'cloud services'
