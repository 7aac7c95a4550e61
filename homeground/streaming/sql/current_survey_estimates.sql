SELECT table_code, area_id, estimate, response_id FROM latest_survey_records
