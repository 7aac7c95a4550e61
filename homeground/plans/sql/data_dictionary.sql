SELECT column_name, description, filled_rows
FROM (VALUES
    ('place_2020_id', 'Place identifier'),
    ('avm_income_ratio', 'Home Value to Income Ratio'),
    ('census_income_ratio', 'Home Value to Income Ratio (ACS Home Values)'),
    ('avm_2023', 'Median Home Value'),
    ('place_home_value_census_2022', 'Median Home Value (ACS)'),
    ('cbsa_income_2022', 'Median Household Income (CBSA)'),
    ('avm_income_ratio_category', 'Home Value to Income Ratio Category'),
    ('census_income_ratio_category', 'Home Value to Income Ratio Category (ACS Home Values)'),
    ('hpa_2012_2024', 'Average Annual Home Price Appreciation (2012-2024)'),
    ('place_name', 'Place Name'),
    ('cbsa_name', 'CBSA Name')
) AS entries (column_name, description)
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM place_affordability) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
) USING (column_name)
