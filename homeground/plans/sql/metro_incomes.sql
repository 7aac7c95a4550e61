SELECT area_id AS cbsa_2020_id, estimate AS cbsa_income_2022 FROM latest_survey_records WHERE table_code = 'B19013'
