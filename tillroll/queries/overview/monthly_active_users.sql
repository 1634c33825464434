-- Distinct buyers per month.
-- uses: dated_lines
SELECT line_month AS month, count(DISTINCT user_id) AS active_users FROM dated_lines GROUP BY ALL
