-- The slices whose hour is metered, with their part of its credits.
SELECT s.*, s.share * h.compute_credits AS slice_credits
FROM query_hour_slices s
JOIN hourly_credits h USING (account_locator, warehouse_id, hour_start)
