WITH margins AS (
    SELECT
        place_2020_id,
        v.estimate / i.estimate AS ratio,
        sqrt(v.margin ** 2 + (ratio * i.margin) ** 2) / i.estimate AS margin
    FROM place_metro_assignment
    JOIN latest_survey_records v ON v.table_code = 'B25077' AND v.area_id = place_2020_id
    JOIN latest_survey_records i ON i.table_code = 'B19013' AND i.area_id = cbsa_2020_id
    WHERE v.estimate > 0 AND i.estimate > 0 AND v.margin >= 0 AND i.margin >= 0
), ends AS (
    SELECT
        *,
        greatest(1, round_even((ratio - margin) * 10, 0)) / 10 AS low,
        greatest(1, round_even((ratio + margin) * 10, 0)) / 10 AS high
    FROM margins
)
SELECT
    place_2020_id,
    ratio AS census_income_ratio,
    margin,
    l.label AS low_category,
    h.label AS high_category,
    l.label = h.label AS class_certain
FROM ends
JOIN ratio_classes l ON low > l.above AND low <= l.up_to
JOIN ratio_classes h ON high > h.above AND high <= h.up_to
