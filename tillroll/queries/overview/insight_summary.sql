-- The key findings in one row.
-- uses: ml_churn_clv_features, segment_summary, rfm_metrics, country_distribution
WITH largest AS (SELECT * FROM country_distribution ORDER BY users DESC, country NULLS LAST LIMIT 1)
SELECT
    (SELECT avg(churned_next_90d) FROM ml_churn_clv_features) AS churn_rate,
    (SELECT min(return_rate) FROM segment_summary) AS min_segment_return_rate,
    (SELECT max(return_rate) FROM segment_summary) AS max_segment_return_rate,
    (SELECT avg(frequency) FROM rfm_metrics) AS avg_frequency,
    (SELECT country FROM largest) AS top_country,
    (SELECT users FROM largest) AS top_country_users
