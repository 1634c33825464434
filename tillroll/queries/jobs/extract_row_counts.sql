-- The header and size of each CSV extract.
-- uses: country_gmv_map, rfm_user_detail, cohort_retention, category_affinity_matrix
SELECT 'country_gmv_map' AS extract_name, 'country,users,gmv' AS header, count(*) AS row_count FROM country_gmv_map
UNION ALL
SELECT
    'rfm_user_detail', 'user_id,country,frequency,monetary,recency_days,tenure_days,return_rate,user_segment', count(*)
FROM rfm_user_detail
UNION ALL
SELECT 'cohort_retention', 'cohort_month,months_since_signup,active_users,cohort_users,retention_rate', count(*)
FROM cohort_retention
UNION ALL
SELECT 'category_affinity_matrix', 'category_a,category_b,co_purchase_orders,lift', count(*)
FROM category_affinity_matrix
