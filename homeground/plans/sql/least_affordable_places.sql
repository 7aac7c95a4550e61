SELECT
    cbsa_2020_id,
    row_number() OVER (PARTITION BY cbsa_2020_id ORDER BY avm_income_ratio DESC, place_2020_id)::INTEGER AS "position",
    place_2020_id,
    place_name,
    avm_income_ratio,
    avm_income_ratio / median(avm_income_ratio) OVER (PARTITION BY cbsa_2020_id) AS times_metro_median
FROM place_ratios_raw
WHERE avm_2023 > 0 AND cbsa_income_2022 > 0
QUALIFY "position" <= 5
