SELECT
    level,
    area_id,
    count(*) AS block_rows,
    count(price) AS valued_rows,
    round_even(median(price), 0) AS avm_2023,
    median(growth) AS hpa_2012_2024
FROM (
    SELECT
        price,
        growth,
        unnest(['block_group', 'tract', 'county', 'state', 'nation']) AS level,
        unnest([block_2020[:12], block_2020[:11], block_2020[:5], block_2020[:2], 'all']) AS area_id
    FROM block_measures
    WHERE well_formed
)
GROUP BY ALL
