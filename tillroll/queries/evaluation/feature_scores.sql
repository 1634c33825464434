-- Each numeric feature of each complete user as a churn score. Without users, a feature has one row of nulls.
-- uses: user_profile, complete_cases
SELECT feature, round(numeric_value, 6) AS score, churned_next_90d AS churned
FROM unnest([
    'frequency', 'monetary', 'avg_order_value', 'recency_days', 'tenure_days', 'avg_categories_per_order',
    'return_rate', 'age'
]) AS numeric_features(feature)
LEFT JOIN (user_profile JOIN complete_cases USING (user_id)) USING (feature)
