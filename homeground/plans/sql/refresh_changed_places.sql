WITH revised AS (
    SELECT place_2020_id, round_even(median(p50_avm_202312), 0) AS new_avm
    FROM merge_block_revisions JOIN named_blocks USING (block_2020)
    GROUP BY ALL
)
SELECT
    place_2020_id,
    avm_2023 AS old_avm,
    new_avm,
    CASE WHEN avm_2023 IS NULL THEN 'added' WHEN new_avm IS NULL THEN 'removed' ELSE 'updated' END AS change
FROM place_home_values FULL JOIN revised USING (place_2020_id)
WHERE avm_2023 IS DISTINCT FROM new_avm
