-- Features from the lines before the cutoff, and labels from the others.
-- uses: dated_lines
WITH history AS (
    SELECT *, min(line_date) OVER (PARTITION BY user_id, order_id) AS ordered_on
    FROM dated_lines
    WHERE line_date < cutoff
), future AS (
    SELECT * FROM dated_lines WHERE line_date >= cutoff
)
SELECT
    user_id, country, gender, age, traffic_source,
    count(DISTINCT order_id) AS frequency,
    sum(sale_price) AS monetary,
    monetary / nullif(count(DISTINCT order_id) FILTER (sale_price IS NOT NULL), 0) AS avg_order_value,
    min(cutoff - ordered_on) AS recency_days,
    max(ordered_on) - min(ordered_on) AS tenure_days,
    count(DISTINCT (order_id, category)) FILTER (category IS NOT NULL) / frequency AS avg_categories_per_order,
    count(DISTINCT order_id) FILTER (returned_at IS NOT NULL) / frequency AS return_rate,
    (SELECT coalesce(sum(sale_price), 0) FROM future WHERE future.user_id = history.user_id) AS clv_next_90d,
    (user_id NOT IN (SELECT user_id FROM future))::BIGINT AS churned_next_90d
FROM history
GROUP BY user_id, country, gender, age, traffic_source
