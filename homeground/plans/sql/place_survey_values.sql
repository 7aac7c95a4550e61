SELECT area_id AS place_2020_id, estimate AS place_home_value_census_2022
FROM latest_survey_records
WHERE table_code = 'B25077'
