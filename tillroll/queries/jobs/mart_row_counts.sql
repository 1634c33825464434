-- The size of the staging view and of each mart.
-- uses: stg_order_items, rfm_user_features, cohort_retention, purchase_funnel, category_pairs
-- uses: order_category_baskets, ml_churn_clv_features
-- uses: country_distribution, category_distribution, monthly_active_users
SELECT 'stg_order_items' AS relation, 'view' AS kind, count(*) AS row_count FROM stg_order_items
UNION ALL SELECT 'rfm_user_features', 'table', count(*) FROM rfm_user_features
UNION ALL SELECT 'cohort_retention', 'table', count(*) FROM cohort_retention
UNION ALL SELECT 'purchase_funnel', 'table', count(*) FROM purchase_funnel
UNION ALL SELECT 'category_pairs', 'table', count(*) FROM category_pairs
UNION ALL SELECT 'order_category_baskets', 'table', count(*) FROM order_category_baskets
UNION ALL SELECT 'ml_churn_clv_features', 'table', count(*) FROM ml_churn_clv_features
UNION ALL SELECT 'country_distribution', 'table', count(*) FROM country_distribution
UNION ALL SELECT 'category_distribution', 'table', count(*) FROM category_distribution
UNION ALL SELECT 'monthly_active_users', 'table', count(*) FROM monthly_active_users
