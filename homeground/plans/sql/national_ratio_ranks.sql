SELECT
    place_2020_id,
    state,
    avm_income_ratio,
    rank() OVER (ORDER BY avm_income_ratio DESC) AS national_rank,
    rank() OVER (PARTITION BY state ORDER BY avm_income_ratio DESC) AS state_rank,
    cume_dist() OVER (ORDER BY avm_income_ratio) AS national_percentile
FROM place_ratios_raw
WHERE avm_2023 > 0 AND cbsa_income_2022 > 0
