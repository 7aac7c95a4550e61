WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY place) AS candidates, max(area) OVER (PARTITION BY place) AS largest
    FROM place_metro_overlap_areas
)
SELECT
    place AS place_2020_id,
    p.namelsad AS place_name,
    p.stusps AS state,
    metro AS cbsa_2020_id,
    m.name AS cbsa_name,
    area AS intersection_area,
    candidates::INTEGER AS candidates
FROM ranked JOIN place_shapes p ON p.geoid = place JOIN cbsa_shapes m ON m.geoid = metro
WHERE area >= largest - 1e-9
QUALIFY row_number() OVER (PARTITION BY place ORDER BY metro) = 1
