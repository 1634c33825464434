-- Mean earlier frequency and spend by churn label.
-- uses: ml_churn_clv_features
SELECT user_group, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM (VALUES ('Retained', 0), ('Churned', 1)) AS outcomes(user_group, churned_next_90d)
LEFT JOIN ml_churn_clv_features USING (churned_next_90d)
GROUP BY user_group
