WITH ranked AS (
    SELECT
        block_2020[:2] AS state_code,
        price,
        growth,
        rank() OVER (PARTITION BY block_2020[:2] ORDER BY price) - 1 AS cheaper,
        count(*) OVER (PARTITION BY block_2020[:2]) AS state_rows
    FROM block_measures
    WHERE well_formed AND price > 0
)
SELECT
    state_code,
    (10 * cheaper // state_rows + 1)::INTEGER AS decile,
    count(*) AS block_rows,
    min(price) AS min_value,
    max(price) AS max_value,
    median(growth) AS median_hpa
FROM ranked
GROUP BY ALL
