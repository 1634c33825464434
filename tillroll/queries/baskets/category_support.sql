-- Orders per category, out of all orders.
-- uses: order_category_baskets
SELECT *, orders / total_orders AS support
FROM (
    SELECT category, count(*) AS orders, (SELECT count(DISTINCT order_id) FROM order_category_baskets) AS total_orders
    FROM order_category_baskets
    WHERE category IS NOT NULL
    GROUP BY category
)
