-- Valid lines with their date and month, the latest date of all, and the cutoff 90 days before it.
-- uses: valid_order_lines
SELECT
    *,
    order_created_at::DATE AS line_date,
    date_trunc('month', order_created_at)::DATE AS line_month,
    max(order_created_at::DATE) OVER () AS latest_date,
    max(order_created_at::DATE) OVER () - 90 AS cutoff,
    min(date_trunc('month', order_created_at)::DATE) OVER (PARTITION BY user_id) AS cohort_month
FROM valid_order_lines
