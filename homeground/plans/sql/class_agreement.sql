WITH places AS (
    SELECT *, avm_2023 > 0 AND place_home_value_census_2022 BETWEEN 1 AND 2000000 AS compared FROM place_affordability
)
SELECT
    avm_income_ratio_category,
    census_income_ratio_category,
    count(*) AS places,
    count(*) FILTER (place_home_value_census_2022 > 2000000) AS capped_places,
    count(*) FILTER (compared) AS compared_places,
    median(avm_2023 / place_home_value_census_2022) FILTER (compared) AS median_model_to_survey
FROM places
GROUP BY ALL
