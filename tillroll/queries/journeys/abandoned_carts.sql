-- Sessions with a cart and no purchase, and the first order of their owner from the last cart on.
-- uses: order_rollup
WITH carts AS (
    SELECT
        session_id,
        traffic_source,
        browser,
        last(user_id ORDER BY created_at, id) FILTER (user_id IS NOT NULL) AS user_id,
        max(created_at) FILTER (event_type = 'cart') AS last_cart_at
    FROM web_events
    GROUP BY 1, 2, 3
    HAVING last_cart_at IS NOT NULL AND count(*) FILTER (event_type = 'purchase') = 0
)
SELECT carts.*, order_id AS next_order_id, order_date AS next_order_at, order_value AS next_order_value
FROM carts
LEFT JOIN order_rollup AS placed ON placed.user_id = carts.user_id AND order_date >= last_cart_at
QUALIFY row_number() OVER (PARTITION BY session_id, traffic_source, browser ORDER BY order_date, order_id) = 1
