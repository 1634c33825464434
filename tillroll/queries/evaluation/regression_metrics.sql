-- The errors of predicting each user's spend by that of the 90 days before the cutoff.
-- uses: complete_cases, dated_lines
WITH forecast AS (
    SELECT
        clv_next_90d - avg(clv_next_90d) OVER () AS deviation,
        clv_next_90d - coalesce(last_spend, 0) AS miss
    FROM complete_cases
    LEFT JOIN (
        SELECT user_id, sum(sale_price) AS last_spend
        FROM dated_lines
        WHERE cutoff - line_date BETWEEN 1 AND 90
        GROUP BY ALL
    ) USING (user_id)
)
SELECT count(*) AS users, avg(abs(miss)) AS mae, 1 - sum(miss * miss) / nullif(sum(deviation * deviation), 0) AS r2
FROM forecast
