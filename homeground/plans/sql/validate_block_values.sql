WITH outcomes AS (
    SELECT
        if(well_formed, left(block_2020, 2), '??') AS state_code,
        CASE
            WHEN block_2020 IS NULL THEN 'null_id'
            WHEN NOT well_formed THEN 'malformed_id'
            WHEN count(*) OVER (PARTITION BY block_2020) > count(*) OVER (PARTITION BY block_2020, price, growth)
                THEN 'conflicting_id'
            WHEN row_number() OVER (PARTITION BY block_2020) > 1 THEN 'repeated_row'
            WHEN price IS NULL THEN 'no_value'
            WHEN price <= 0 THEN 'not_positive'
            ELSE 'ok'
        END AS outcome
    FROM block_measures
)
SELECT state_code, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
