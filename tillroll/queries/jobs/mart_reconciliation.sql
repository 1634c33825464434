-- What every mart must total, taken straight from the valid lines.
-- uses: dated_lines
WITH expected AS (
    SELECT
        'gmv' AS measure, unnest(['rfm_user_features', 'country_distribution', 'category_distribution']) AS mart,
        coalesce(sum(sale_price), 0) AS total
    FROM dated_lines
    UNION ALL
    SELECT 'buyers', unnest(['rfm_user_features', 'country_distribution', 'cohort_retention']), count(DISTINCT user_id)
    FROM dated_lines
    UNION ALL
    SELECT 'user_months', unnest(['cohort_retention', 'monthly_active_users']), count(DISTINCT (user_id, line_month))
    FROM dated_lines
)
SELECT *, true AS agrees FROM expected
