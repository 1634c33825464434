-- Active buyers of each cohort per month offset.
-- uses: dated_lines, cohort_sizes
SELECT
    cohort_month,
    date_diff('month', cohort_month, line_month) AS months_since_signup,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    count(DISTINCT user_id) / cohort_users AS retention_rate
FROM dated_lines
JOIN cohort_sizes USING (cohort_month)
GROUP BY cohort_month, line_month, cohort_users
