-- The hours of each stage that a valid line has entered.
-- uses: valid_order_lines
WITH stages AS (
    SELECT *, 'ship' AS stage, order_created_at AS began, shipped_at AS ended FROM valid_order_lines
    UNION ALL
    SELECT *, 'deliver', shipped_at, delivered_at FROM valid_order_lines
    UNION ALL
    SELECT *, 'return', delivered_at, returned_at FROM valid_order_lines
)
SELECT
    date_trunc('month', order_created_at)::DATE AS month,
    country,
    stage,
    count(taken) AS timed_lines,
    count(*) FILTER (ended IS NULL) AS unended_lines,
    count(*) FILTER (ended < began) AS backward_lines,
    avg(taken) AS avg_hours,
    quantile_cont(taken, 0.5) AS median_hours,
    quantile_cont(taken, 0.9) AS p90_hours
FROM (SELECT *, if(ended >= began, (epoch_us(ended) - epoch_us(began)) / 3.6e9, NULL) AS taken FROM stages)
WHERE began IS NOT NULL
GROUP BY 1, 2, 3
