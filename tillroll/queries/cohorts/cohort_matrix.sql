-- The retention rates of each cohort as one array over all offsets.
-- uses: cohort_retention, cohort_sizes
SELECT cohort_month, list(retention_rate ORDER BY months_since_signup) AS retention_rates
FROM (
    SELECT
        cohort_month,
        unnest(range((SELECT max(months_since_signup) + 1 FROM cohort_retention))) AS months_since_signup
    FROM cohort_sizes
)
LEFT JOIN cohort_retention USING (cohort_month, months_since_signup)
GROUP BY cohort_month
