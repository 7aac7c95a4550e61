SELECT
    block_2020[:11] AS tract_2020_id,
    count(*) AS block_rows,
    round_even(median(p50_avm_202312), 0) AS avm_2023,
    median(avg_annual_hpa_2012_2024) AS avg_annual_hpa_2012_2024
FROM merge_block_revisions
WHERE block_2020 IS NOT NULL
GROUP BY 1
