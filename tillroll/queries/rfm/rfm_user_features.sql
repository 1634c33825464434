-- The scores with the segment they imply.
-- uses: rfm_scores
SELECT
    *,
    CASE
        WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN '高价值活跃用户'
        WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN '高价值流失预警'
        WHEN r_score >= 4 AND f_score <= 2 THEN '新用户/潜力用户'
        WHEN r_score <= 2 AND f_score <= 2 THEN '沉睡/低价值用户'
        ELSE '一般用户'
    END AS user_segment
FROM rfm_scores
