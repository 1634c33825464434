-- Co-purchases and lift of every ordered pair of different categories.
-- uses: order_category_baskets, category_support
WITH members AS (SELECT * FROM order_category_baskets JOIN category_support USING (category))
SELECT
    one.category AS category_a,
    other.category AS category_b,
    count(*) AS co_purchase_orders,
    count(*) / max(one.support * other.orders) AS lift
FROM members AS one
JOIN members AS other USING (order_id)
WHERE one.category <> other.category
GROUP BY ALL
