-- The measures with their quintiles; ties go by user_id.
-- uses: rfm_metrics
SELECT *, r_score + f_score + m_score AS rfm_total
FROM (
    SELECT
        *,
        ntile(5) OVER (ORDER BY -recency_days, user_id) AS r_score,
        ntile(5) OVER (ORDER BY frequency, user_id) AS f_score,
        ntile(5) OVER (ORDER BY round(monetary, 2) NULLS FIRST, user_id) AS m_score
    FROM rfm_metrics
)
