SELECT
    table_code,
    area_id,
    count(*) AS records,
    count(DISTINCT coalesce(r.estimate::VARCHAR, 'none')) AS estimates,
    kept.estimate AS kept_estimate,
    min(r.estimate) FILTER (r.estimate >= 0) AS lowest_amount,
    max(r.estimate) FILTER (r.estimate >= 0) AS highest_amount,
    (kept.estimate IS NULL OR kept.estimate < 0) AND lowest_amount IS NOT NULL AS amount_lost
FROM survey_records r JOIN latest_survey_records kept USING (table_code, area_id)
GROUP BY table_code, area_id, kept.estimate
HAVING estimates > 1
