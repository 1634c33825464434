-- Each buyer's unscored RFM measures.
-- uses: valid_order_lines
WITH lines AS (
    SELECT
        *,
        min(order_created_at::DATE) OVER (PARTITION BY user_id, order_id) AS ordered_on,
        max(order_created_at::DATE) OVER () AS today
    FROM valid_order_lines
)
SELECT
    user_id,
    count(DISTINCT order_id) AS frequency,
    sum(sale_price) AS monetary,
    min(today - ordered_on) AS recency_days,
    max(ordered_on) - min(ordered_on) AS tenure_days,
    count(DISTINCT order_id) FILTER (returned_at IS NOT NULL) / count(DISTINCT order_id) AS return_rate
FROM lines
GROUP BY user_id
