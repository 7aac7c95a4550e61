SELECT
    place_2020_id, place_name, state, cbsa_2020_id, cbsa_name, cbsa_income_2022, place_home_value_census_2022,
    placename, stab, avm_2023,
    avg_annual_hpa_2012_2024 AS hpa_2012_2024,
    avm_2023 / nullif(cbsa_income_2022, 0) AS avm_income_ratio,
    place_home_value_census_2022 / nullif(cbsa_income_2022, 0) AS census_income_ratio
FROM place_metro_assignment
JOIN metro_incomes USING (cbsa_2020_id)
JOIN place_survey_values USING (place_2020_id)
LEFT JOIN place_home_values USING (place_2020_id)
