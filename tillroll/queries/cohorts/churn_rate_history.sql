-- Churn and spend in the 90 days after each month start, among the buyers before it.
-- uses: dated_lines
WITH month_starts AS (
    SELECT unnest(generate_series(min(line_month) + INTERVAL 1 MONTH, max(cutoff)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
        AS day
    FROM dated_lines
), outlook AS (
    SELECT day, user_id, sale_price, line_date BETWEEN day AND day + 90 AS in_future
    FROM month_starts
    JOIN dated_lines ON cohort_month < day
), counted AS (
    SELECT
        day AS cutoff,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (in_future) AS churned_users,
        coalesce(sum(sale_price) FILTER (in_future), 0) AS spend
    FROM outlook
    GROUP BY day
)
SELECT cutoff, users, churned_users, churned_users / users AS churn_rate, spend / users AS avg_future_spend
FROM counted
