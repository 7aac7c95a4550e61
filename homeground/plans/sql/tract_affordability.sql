WITH tracts AS (
    SELECT
        tract_2020_id, place_2020_id, cbsa_2020_id, avm_2023, cbsa_income_2022,
        round_even(avm_2023 / nullif(cbsa_income_2022, 0) * 10, 0) / 10 + 0 AS avm_income_ratio
    FROM tract_home_values
    JOIN tract_place_allocation USING (tract_2020_id)
    JOIN place_metro_assignment USING (place_2020_id)
    JOIN metro_incomes USING (cbsa_2020_id)
    WHERE is_main
)
SELECT tracts.*, coalesce(label, 'No Data') AS avm_income_ratio_category
FROM tracts LEFT JOIN ratio_classes ON avm_income_ratio > above AND avm_income_ratio <= up_to
