-- The sorted categories of every order that has any.
-- uses: order_category_baskets
SELECT order_id, list(category ORDER BY category) AS categories
FROM order_category_baskets
WHERE category IS NOT NULL
GROUP BY order_id
