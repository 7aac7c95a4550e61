SELECT
    count(DISTINCT geoid) AS places,
    min(corner[1]) AS min_lon,
    min(corner[2]) AS min_lat,
    max(corner[1]) AS max_lon,
    max(corner[2]) AS max_lat
FROM (
    SELECT geoid, unnest(flatten(flatten(geometry.polygons))) AS corner
    FROM place_shapes JOIN mapped_places ON geoid = place_2020_id
)
