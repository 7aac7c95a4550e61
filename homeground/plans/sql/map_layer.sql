WITH formatted AS (
    SELECT * REPLACE (
        replace(format('${:,}', avm_2023::HUGEINT), '$-', '-$') AS avm_2023,
        replace(format('${:,}', cbsa_income_2022), '$-', '-$') AS cbsa_income_2022,
        replace(format('${:,}', place_home_value_census_2022), '$-', '-$') AS place_home_value_census_2022
    )
    FROM mapped_places
)
SELECT
    place_2020_id, place_name, avm_income_ratio, avm_income_ratio_category, class_rank, fill_color,
    avm_2023, cbsa_income_2022, place_home_value_census_2022,
    'Price to Income Ratio: ' || regexp_replace(printf('%.1f', avm_income_ratio), '\.0$', '')
        || '<br>Home Value (2023 Place Median): ' || avm_2023
        || '<br>Household Income (CBSA, 2022 Median): ' || cbsa_income_2022
        || '<br>Place:' || coalesce(place_name, 'NA')
        || '<br>CBSA: ' || coalesce(cbsa_name, 'NA') || ' '
        || '<br>Source: valuation model, survey' AS tooltip
FROM formatted
