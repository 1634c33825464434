-- First-time buyers per month.
-- uses: dated_lines
SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated_lines GROUP BY ALL
