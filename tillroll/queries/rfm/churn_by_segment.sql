-- Churn and spend after the cutoff, by the segment before it.
-- uses: earlier_segments, dated_lines
SELECT
    user_segment,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (order_id IS NULL) AS churned_users,
    count(*) FILTER (order_id IS NULL) / count(DISTINCT user_id) AS churn_rate,
    coalesce(sum(sale_price), 0) / count(DISTINCT user_id) AS avg_future_spend
FROM earlier_segments
LEFT JOIN (SELECT * FROM dated_lines WHERE line_date >= cutoff) USING (user_id)
GROUP BY user_segment
