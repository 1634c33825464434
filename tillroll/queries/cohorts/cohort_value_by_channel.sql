-- Every month to date of each channel's cohorts, with revenue accumulated per head.
-- uses: dated_lines
WITH grid AS (
    SELECT
        traffic_source, cohort_month,
        unnest(range(date_diff('month', cohort_month, max(latest_date)) + 1)) AS months_since_signup,
        count(DISTINCT user_id) AS cohort_users
    FROM dated_lines
    GROUP BY traffic_source, cohort_month
), cells AS (
    SELECT grid.*, count(DISTINCT user_id) AS active_users, coalesce(sum(sale_price), 0) AS gmv
    FROM grid
    LEFT JOIN dated_lines AS line
        ON line.traffic_source IS NOT DISTINCT FROM grid.traffic_source
        AND line.cohort_month = grid.cohort_month
        AND date_diff('month', line.cohort_month, line_month) = months_since_signup
    GROUP BY ALL
)
SELECT
    *,
    sum(gmv) OVER (PARTITION BY traffic_source, cohort_month ORDER BY months_since_signup) / cohort_users
        AS cumulative_gmv_per_user
FROM cells
