SELECT
    geoid AS place_2020_id,
    stusps AS state,
    cbsa_2020_id,
    CASE
        WHEN geometry IS NULL OR len(geometry.polygons) = 0 THEN 'no_shape'
        WHEN cbsa_2020_id IS NULL THEN 'no_metro'
        WHEN cbsa_2020_id NOT IN (SELECT cbsa_2020_id FROM metro_incomes) THEN 'no_income_row'
        WHEN geoid NOT IN (SELECT place_2020_id FROM place_survey_values) THEN 'no_survey_row'
        WHEN geoid NOT IN (SELECT place_2020_id FROM place_affordability) THEN 'no_ratio'
        ELSE 'no_class'
    END AS reason
FROM place_shapes LEFT JOIN place_metro_assignment a ON geoid = a.place_2020_id
WHERE geoid NOT IN (SELECT place_2020_id FROM mapped_places)
