-- The cost of each hundredth of a currency's queries, dearest first.
SELECT
    currency,
    band,
    count(*) AS queries,
    sum(query_cost) AS band_cost,
    sum(sum(query_cost)) OVER (PARTITION BY currency ORDER BY band)
        / nullif(sum(sum(query_cost)) OVER (PARTITION BY currency), 0) AS cumulative_share
FROM (
    SELECT
        *,
        ceil(
            100 * row_number() OVER (PARTITION BY currency ORDER BY query_cost DESC)
            / count(*) OVER (PARTITION BY currency)
        )::INT AS band
    FROM cost_per_query
    WHERE query_cost IS NOT NULL
)
GROUP BY currency, band
