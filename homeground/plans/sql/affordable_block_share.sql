WITH blocks AS (
    SELECT place_2020_id, cbsa_2020_id, round_even(price / cbsa_income_2022 * 10, 0) AS tenths
    FROM matched_blocks JOIN place_ratios_raw USING (place_2020_id)
    WHERE price > 0 AND cbsa_income_2022 > 0
)
SELECT
    place_2020_id,
    cbsa_2020_id,
    count(*) AS valued_rows,
    count(*) FILTER (tenths <= 49) AS inclusive_rows,
    count(*) FILTER (tenths BETWEEN 50 AND 99) AS at_risk_rows,
    count(*) FILTER (tenths >= 100) AS exclusionary_rows,
    inclusive_rows / valued_rows AS inclusive_share
FROM blocks
GROUP BY place_2020_id, cbsa_2020_id
