WITH centred AS (
    SELECT block_2020, price, block_2020[:11] AS tract, median(price) OVER (PARTITION BY tract) AS tract_median
    FROM block_measures
    WHERE block_2020 IS NOT NULL AND price IS NOT NULL
), scaled AS (
    SELECT *, median(abs(price - tract_median)) OVER (PARTITION BY tract) AS tract_mad FROM centred
)
SELECT DISTINCT
    block_2020,
    price AS p50_avm_202312,
    tract AS tract_2020_id,
    tract_median,
    tract_mad,
    (price - tract_median) / tract_mad AS score
FROM scaled
WHERE tract_mad > 0 AND abs(price - tract_median) > 10 * tract_mad
