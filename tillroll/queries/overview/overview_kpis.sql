-- The headline figures.
-- uses: rfm_metrics
SELECT
    count(*) AS users,
    coalesce(sum(monetary), 0) AS gmv,
    gmv / sum(frequency) AS avg_order_value,
    avg(return_rate) AS avg_return_rate
FROM rfm_metrics
