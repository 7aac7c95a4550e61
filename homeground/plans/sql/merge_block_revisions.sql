WITH winners AS (
    SELECT *
    FROM distinct_revisions
    WHERE block_2020 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_2020 ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT block_2020, p50_avm_202312, avg_annual_hpa_2012_2024, revision_id FROM winners WHERE NOT withdrawn
UNION ALL
SELECT block_2020, price, growth, NULL FROM block_measures ANTI JOIN winners USING (block_2020)
