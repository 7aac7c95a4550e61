WITH states AS (
    SELECT *
    FROM distinct_revisions
    WHERE block_2020 IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY block_2020, revised_at)
)
SELECT
    revision_id, block_2020, p50_avm_202312, avg_annual_hpa_2012_2024,
    make_timestamp(epoch_us(revised_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY block_2020 ORDER BY revised_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM states
QUALIFY NOT withdrawn
