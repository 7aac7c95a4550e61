WITH blocks AS (
    SELECT cbsa_2020_id, place_2020_id, ln(price) AS level, avg(level) OVER (PARTITION BY place_2020_id) AS place_level
    FROM matched_blocks JOIN place_metro_assignment USING (place_2020_id)
    WHERE price > 0
)
SELECT
    cbsa_2020_id,
    count(DISTINCT place_2020_id) AS places,
    count(*) AS valued_rows,
    var_pop(level - place_level) AS within_variance,
    var_pop(place_level) AS between_variance,
    between_variance / nullif(var_pop(level), 0) AS between_share
FROM blocks
GROUP BY cbsa_2020_id
HAVING places > 1
