SELECT
    block_2020,
    count(*) AS lines,
    count(DISTINCT place_2020_id) AS places,
    first(place_2020_id ORDER BY src_file, line_no) AS kept_place,
    any_value(place_2020_id ORDER BY afact DESC NULLS LAST, src_file, line_no) AS largest_place,
    kept_place IS NOT DISTINCT FROM largest_place AS agrees
FROM crosswalk_lines
WHERE block_2020 IS NOT NULL
GROUP BY block_2020
HAVING places >= 2
