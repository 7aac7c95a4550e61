WITH rounded AS (
    SELECT * EXCLUDE (placename, stab) REPLACE (
        round_even(avm_income_ratio * 10, 0) / 10 + 0 AS avm_income_ratio,
        round_even(census_income_ratio * 10, 0) / 10 + 0 AS census_income_ratio
    )
    FROM place_ratios_raw
    WHERE avm_income_ratio IS NOT NULL OR census_income_ratio IS NOT NULL
)
SELECT
    rounded.*,
    coalesce(a.label, 'No Data') AS avm_income_ratio_category,
    coalesce(c.label, 'No Data') AS census_income_ratio_category
FROM rounded
LEFT JOIN ratio_classes a ON avm_income_ratio > a.above AND avm_income_ratio <= a.up_to
LEFT JOIN ratio_classes c ON census_income_ratio > c.above AND census_income_ratio <= c.up_to
