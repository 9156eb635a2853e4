-- Every metering row, with times as UTC wall-clock timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(start_time)) AS start_time,
    make_timestamp(epoch_us(end_time)) AS end_time,
    make_timestamp(epoch_us(available_at)) AS available_at
)
FROM warehouse_metering
