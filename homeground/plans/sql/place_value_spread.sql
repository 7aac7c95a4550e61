SELECT
    place_2020_id,
    count(*) AS valued_rows,
    quantile_cont(price, 0.1::DOUBLE) AS p10,
    quantile_cont(price, 0.25::DOUBLE) AS p25,
    quantile_cont(price, 0.5::DOUBLE) AS p50,
    quantile_cont(price, 0.75::DOUBLE) AS p75,
    quantile_cont(price, 0.9::DOUBLE) AS p90,
    if(p10 < 1, NULL, p90 / p10) AS p90_to_p10
FROM matched_blocks
WHERE price IS NOT NULL
GROUP BY place_2020_id
