-- The winning record of every area.
SELECT *
FROM survey_records
QUALIFY
    row_number() OVER (PARTITION BY table_code, area_id ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
