WITH weighted AS (
    SELECT
        place_2020_id,
        price,
        sum(pop20) OVER (PARTITION BY place_2020_id ORDER BY price) AS up_to_here,
        sum(pop20) OVER (PARTITION BY place_2020_id)::BIGINT AS total_weight
    FROM matched_blocks
    WHERE price IS NOT NULL AND pop20 > 0
)
SELECT
    place_2020_id,
    total_weight,
    min(price) FILTER (up_to_here >= total_weight / 2) AS weighted_median,
    median(price) AS plain_median
FROM weighted
GROUP BY ALL
