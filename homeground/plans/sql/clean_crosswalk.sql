SELECT block_2020, place_2020_id, placename, stab, pop20
FROM crosswalk_lines
WHERE block_2020 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block_2020 ORDER BY src_file, line_no) = 1
