SELECT
    revision_id,
    block_2020,
    p50_avm_202312,
    avm_2023 AS tract_avm,
    if(p50_avm_202312 > avm_2023, 'high', 'low') AS direction
FROM distinct_revisions JOIN tract_home_values ON tract_2020_id = block_2020[:11]
WHERE NOT withdrawn AND avm_2023 > 0 AND (p50_avm_202312 > 3 * avm_2023 OR 3 * p50_avm_202312 < avm_2023)
