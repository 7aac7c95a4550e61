SELECT
    *,
    population / nullif(sum(population) OVER (PARTITION BY tract_2020_id), 0) AS share,
    row_number() OVER (PARTITION BY tract_2020_id ORDER BY population DESC, blocks DESC, place_2020_id) = 1 AS is_main
FROM (
    SELECT
        block_2020[:11] AS tract_2020_id,
        place_2020_id,
        count(*) AS blocks,
        sum(coalesce(pop20, 0))::BIGINT AS population
    FROM clean_crosswalk
    WHERE place_2020_id IS NOT NULL
    GROUP BY ALL
)
