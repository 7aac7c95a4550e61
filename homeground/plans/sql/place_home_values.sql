SELECT
    place_2020_id,
    min(placename) AS placename,
    min(stab) AS stab,
    round_even(median(price), 0) AS avm_2023,
    median(growth) AS avg_annual_hpa_2012_2024
FROM matched_blocks
GROUP BY place_2020_id
HAVING count(price) > 0
