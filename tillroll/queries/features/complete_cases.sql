-- The users without a null feature.
-- uses: ml_churn_clv_features
SELECT * FROM ml_churn_clv_features WHERE COLUMNS(*) IS NOT NULL
