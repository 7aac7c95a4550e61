-- Every block revision once, with NaN read as null.
SELECT DISTINCT * REPLACE (
    if(isnan(p50_avm_202312), NULL, p50_avm_202312) AS p50_avm_202312,
    if(isnan(avg_annual_hpa_2012_2024), NULL, avg_annual_hpa_2012_2024) AS avg_annual_hpa_2012_2024
)
FROM block_revisions
