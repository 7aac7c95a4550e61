WITH ids AS (
    SELECT
        block_2020,
        block_2020 IN (SELECT block_2020 FROM block_values) IS TRUE AS in_values,
        block_2020 IN (SELECT block_2020 FROM clean_crosswalk) AS in_crosswalk,
        block_2020 IN (SELECT block_2020 FROM named_blocks) AS is_named
    FROM (SELECT block_2020 FROM block_values UNION SELECT block_2020 FROM clean_crosswalk)
    WHERE block_2020 IS NOT NULL
)
SELECT
    left(block_2020, 2) AS state_code,
    count(*) FILTER (in_values AND in_crosswalk) AS matched,
    count(*) FILTER (NOT in_crosswalk) AS values_only,
    count(*) FILTER (NOT in_values) AS crosswalk_only,
    count(*) FILTER (in_values AND is_named) AS in_named_place,
    matched / nullif(matched + values_only, 0) AS match_share
FROM ids
GROUP BY 1
