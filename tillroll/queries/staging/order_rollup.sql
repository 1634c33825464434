-- One row per user and order.
-- uses: valid_order_lines
SELECT
    user_id, order_id,
    min(order_created_at) AS order_date,
    sum(sale_price) AS order_value,
    count(returned_at) > 0 AS order_has_return,
    count(DISTINCT category) AS categories_in_order
FROM valid_order_lines
GROUP BY ALL
