-- Even-odd overlap by vertical slabs. Within a slab no edges cross, so the ground between two
-- neighbouring edges is a trapezoid, which counts if an odd number of each shape's edges lie below.
WITH rings AS (
    SELECT true AS of_place, geoid, unnest(flatten(geometry.polygons)) AS ring FROM place_shapes
    UNION ALL
    SELECT false, geoid, unnest(flatten(geometry.polygons)) FROM cbsa_shapes
), edges AS (
    SELECT of_place, geoid, least(a, b)[1] AS x1, least(a, b)[2] AS y1, greatest(a, b)[1] AS x2, greatest(a, b)[2] AS y2
    FROM (SELECT of_place, geoid, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
    WHERE a[1] <> b[1]
), boxes AS (
    SELECT
        of_place, geoid, min(x1) AS west, max(x2) AS east, min(least(y1, y2)) AS south, max(greatest(y1, y2)) AS north
    FROM edges
    GROUP BY ALL
), pairs AS (
    SELECT p.geoid AS place, m.geoid AS metro, p.west, p.east, unnest([true, false]) AS of_place
    FROM boxes p JOIN boxes m ON p.west < m.east AND m.west < p.east AND p.south < m.north AND m.south < p.north
    WHERE p.of_place AND NOT m.of_place
), lines AS (
    SELECT place, metro, e.of_place, x1, y1, x2, (y2 - y1) / (x2 - x1) AS slope
    FROM pairs p JOIN edges e ON e.of_place = p.of_place AND e.geoid = if(p.of_place, place, metro)
    WHERE x1 < east AND x2 > west
), stops AS (
    SELECT place, metro, unnest([x1, x2]) AS x FROM lines
    UNION
    SELECT place, metro, a.x1 + (b.y1 + b.slope * (a.x1 - b.x1) - a.y1) / (a.slope - b.slope) AS x
    FROM lines a JOIN lines b USING (place, metro)
    WHERE a.slope > b.slope AND x > greatest(a.x1, b.x1) AND x < least(a.x2, b.x2)
), slabs AS (
    SELECT place, metro, x, lead(x) OVER (PARTITION BY place, metro ORDER BY x) AS next_x FROM stops
), heights AS (
    SELECT place, metro, of_place, x, next_x - x AS width, y1 + slope * (x - x1 + width / 2) AS y
    FROM slabs JOIN lines USING (place, metro)
    WHERE x1 <= x AND next_x <= x2
), trapezoids AS (
    SELECT
        place,
        metro,
        width * (lead(y) OVER upwards - y) AS area,
        sum(of_place::INTEGER) OVER upwards % 2 = 1 AND sum(1 - of_place::INTEGER) OVER upwards % 2 = 1 AS in_both
    FROM heights
    WINDOW upwards AS (PARTITION BY place, metro, x ORDER BY y, of_place ROWS UNBOUNDED PRECEDING)
)
SELECT place, metro, sum(area) AS area FROM trapezoids WHERE in_both GROUP BY ALL HAVING sum(area) > 1e-9
