SELECT
    left(block_2020, 11) AS tract_2020_id,
    round_even(median(price), 0) AS avm_2023,
    median(growth) AS avg_annual_hpa_2012_2024
FROM block_measures
WHERE block_2020 IS NOT NULL
GROUP BY 1
