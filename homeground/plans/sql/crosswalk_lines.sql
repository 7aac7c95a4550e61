-- Every crosswalk line with its block and place id.
SELECT *, county || replace(tract, '.', '') || block AS block_2020, state || place AS place_2020_id
FROM block_crosswalk
