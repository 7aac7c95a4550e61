-- Block value rows with NaN read as null.
SELECT
    block_2020,
    regexp_full_match(block_2020, '[0-9]{15}') AS well_formed,
    if(isnan(p50_avm_202312), NULL, p50_avm_202312) AS price,
    if(isnan(avg_annual_hpa_2012_2024), NULL, avg_annual_hpa_2012_2024) AS growth
FROM block_values
