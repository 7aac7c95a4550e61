WITH observations (check_name, observed) AS (
    SELECT 'repeated_places', (count(DISTINCT (place_2020_id, placename, stab)) - count(DISTINCT place_2020_id))::DOUBLE
    FROM matched_blocks
    UNION ALL SELECT 'known_place', count(*) FROM place_home_values WHERE place_2020_id = '0744100'
    UNION ALL SELECT 'place_count', count(*) FROM place_home_values
    UNION ALL SELECT 'tract_states', count(DISTINCT left(tract_2020_id, 2)) FROM tract_home_values
    UNION ALL SELECT 'place_states', count(DISTINCT left(place_2020_id, 2)) FROM place_home_values
    UNION ALL SELECT 'median_value', median(avm_2023) FROM place_home_values
)
SELECT
    *,
    CASE check_name
        WHEN 'repeated_places' THEN observed = 0
        WHEN 'known_place' THEN observed = 1
        WHEN 'place_count' THEN observed > 30000
        WHEN 'median_value' THEN coalesce(observed > 200000, false)
        ELSE observed = 51
    END AS passed
FROM observations
