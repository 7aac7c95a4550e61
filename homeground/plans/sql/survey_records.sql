-- Every usable record of both survey tables.
WITH records AS (
    SELECT
        response_id,
        table_code,
        record_no,
        right(max(cell) FILTER (column_name = 'geo_id'), if(table_code = 'B19013', 5, 7)) AS area_id,
        max(cell) FILTER (column_name = lower(table_code) || '_001e') AS estimate_text,
        max(cell) FILTER (column_name = lower(table_code) || '_001m') AS margin_text
    FROM read_survey_cells
    WHERE table_code IN ('B19013', 'B25077')
    GROUP BY response_id, table_code, record_no
    HAVING bool_or(column_name = lower(table_code) || '_001e')
)
SELECT
    table_code,
    area_id,
    fetched_at,
    response_id,
    record_no,
    if(regexp_full_match(estimate_text, '-?[0-9]{1,18}'), try_cast(estimate_text AS BIGINT), NULL) AS estimate,
    if(regexp_full_match(margin_text, '-?[0-9]{1,18}'), try_cast(margin_text AS BIGINT), NULL) AS margin
FROM records JOIN survey_responses USING (response_id, table_code)
WHERE area_id IS NOT NULL
