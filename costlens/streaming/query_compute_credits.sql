-- The metered hours and compute credits of each query, priced or not.
SELECT account_locator, query_id, count(*) AS metered_hours, sum(slice_credits) AS compute_credits
FROM metered_slices
GROUP BY ALL
