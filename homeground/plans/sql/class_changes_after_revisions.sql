WITH compared AS (
    SELECT
        place_2020_id, place_name,
        round_even(avm_income_ratio * 10, 0) / 10 + 0 AS old_ratio,
        round_even(new_avm / nullif(cbsa_income_2022, 0) * 10, 0) / 10 + 0 AS new_ratio
    FROM place_ratios_raw JOIN refresh_changed_places USING (place_2020_id)
)
SELECT compared.*, coalesce(o.label, 'No Data') AS old_category, coalesce(n.label, 'No Data') AS new_category
FROM compared
LEFT JOIN ratio_classes o ON old_ratio > o.above AND old_ratio <= o.up_to
LEFT JOIN ratio_classes n ON new_ratio > n.above AND new_ratio <= n.up_to
WHERE o.label IS DISTINCT FROM n.label
