WITH parts AS (
    SELECT geoid, unnest(geometry.polygons) AS rings, generate_subscripts(geometry.polygons, 1) AS part
    FROM place_shapes
), corners AS (
    SELECT *, unnest(range(4, 13)) AS zoom FROM (SELECT geoid, part, unnest(flatten(rings)) AS corner FROM parts)
), corner_tiles AS (
    SELECT
        geoid, part, zoom, 1 << zoom AS n,
        greatest(0, least(n - 1, floor(n * (corner[1] + 180) / 360)))::INTEGER AS x,
        greatest(0, least(n - 1, floor(n * (1 - asinh(tan(radians(corner[2]))) / pi()) / 2)))::INTEGER AS y
    FROM corners
), tile_columns AS (
    SELECT geoid, zoom, unnest(generate_series(min(x), max(x))) AS x, generate_series(min(y), max(y)) AS ys
    FROM corner_tiles
    GROUP BY geoid, part, zoom
)
SELECT
    zoom::INTEGER AS zoom,
    x::INTEGER AS tile_x,
    y::INTEGER AS tile_y,
    count(*) AS places,
    count(*) FILTER (class_rank >= 4) AS exclusionary_places,
    median(avm_income_ratio) AS median_ratio
FROM (SELECT DISTINCT geoid, zoom, x, unnest(ys) AS y FROM tile_columns) JOIN mapped_places ON geoid = place_2020_id
GROUP BY ALL
