-- Co-purchases and lift of every pair of products.
-- uses: valid_order_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM valid_order_lines)
)
SELECT
    one.product_id AS product_a,
    other.product_id AS product_b,
    count(*) AS co_purchase_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / max(one.orders * other.orders) AS lift
FROM members AS one
JOIN members AS other USING (order_id)
WHERE one.product_id < other.product_id
GROUP BY one.product_id, other.product_id
