-- The features without their labels.
-- uses: ml_churn_clv_features
SELECT * EXCLUDE (clv_next_90d, churned_next_90d) FROM ml_churn_clv_features
