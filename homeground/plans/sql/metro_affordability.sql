WITH residents AS (
    SELECT place_2020_id, sum(coalesce(pop20, 0)) AS people FROM clean_crosswalk GROUP BY ALL
), metro_values AS (
    SELECT cbsa_2020_id, round_even(median(price), 0) AS metro_avm
    FROM matched_blocks JOIN mapped_places USING (place_2020_id)
    GROUP BY ALL
)
SELECT
    cbsa_2020_id,
    cbsa_name,
    cbsa_income_2022,
    count(*) AS places,
    count(*) FILTER (class_rank >= 4) AS exclusionary_places,
    metro_avm,
    metro_avm / cbsa_income_2022 AS metro_ratio,
    sum(people)::BIGINT AS population,
    sum(if(class_rank >= 4, people, 0)) / nullif(sum(people), 0) AS exclusionary_share
FROM mapped_places JOIN residents USING (place_2020_id) JOIN metro_values USING (cbsa_2020_id)
GROUP BY cbsa_2020_id, cbsa_name, cbsa_income_2022, metro_avm
