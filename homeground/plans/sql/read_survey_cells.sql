WITH payloads AS (
    SELECT response_id, table_code, try_cast(try_cast(payload AS JSON) AS VARCHAR[][]) AS arrays
    FROM survey_responses
), records AS (
    SELECT response_id, table_code, arrays[1] AS names, unnest(arrays) AS cells, generate_subscripts(arrays, 1) AS n
    FROM payloads
    WHERE len(arrays) = list_count(arrays)
)
SELECT
    response_id,
    table_code,
    (n - 1)::INTEGER AS record_no,
    place::INTEGER AS column_no,
    lower(names[place]) AS column_name,
    cells[place] AS cell
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM records WHERE n > 1)
