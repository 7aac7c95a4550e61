WITH members AS (
    SELECT unnest([place_2020_id[:2], 'all']) AS state_code, avm_income_ratio_category AS own, hpa_2012_2024
    FROM place_affordability
), offered AS (
    SELECT *, unnest((SELECT list(label) || ['No Data'] FROM ratio_classes)) AS category FROM members
)
SELECT
    state_code,
    category,
    count(*) FILTER (own = category) AS places,
    places / count(*) AS share,
    median(hpa_2012_2024) FILTER (own = category) AS median_hpa
FROM offered
GROUP BY state_code, category
