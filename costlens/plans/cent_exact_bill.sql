-- Each hour's bill in cents, shared by milliseconds with the leftovers to the largest remainders.
WITH products AS (
    SELECT
        h.account_locator, h.warehouse_id, h.hour_start, h.currency,
        sum((m.credits_used_compute::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT)
            * (h.effective_rate::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS product
    FROM warehouse_hour_cost h
    JOIN utc_metering m
        ON m.account_locator = h.account_locator
        AND m.warehouse_id IS NOT DISTINCT FROM h.warehouse_id
        AND m.start_time = h.hour_start
    WHERE isfinite(h.warehouse_cost)
    GROUP BY 1, 2, 3, 4, h.effective_rate
),
claims AS (
    SELECT
        account_locator, warehouse_id, hour_start, query_id, slice_ms, currency,
        sign(product) AS direction,
        (abs(product) + 5000000000000000) // 10000000000000000 AS bill,
        sum(coalesce(slice_ms, 1)) OVER (PARTITION BY account_locator, warehouse_id, hour_start)
            AS total,
        bill * coalesce(slice_ms, 1) AS claim
    FROM products
    LEFT JOIN (FROM query_hour_slices WHERE slice_ms > 0)
        USING (account_locator, warehouse_id, hour_start)
)
SELECT
    account_locator, warehouse_id, hour_start, query_id,
    coalesce(slice_ms, 0) AS slice_ms,
    currency,
    (direction * bill)::BIGINT AS bill_cents,
    (direction * (claim // total + (
        row_number() OVER (same_hour ORDER BY claim % total DESC, query_id)
            <= bill - sum(claim // total) OVER same_hour
    )::INTEGER))::BIGINT AS cents
FROM claims
WINDOW same_hour AS (PARTITION BY account_locator, warehouse_id, hour_start)
