-- Orders by their number of categories.
-- uses: order_category_baskets
SELECT basket_size, count(*) AS orders, count(*) / sum(count(*)) OVER () AS order_share
FROM (SELECT count(category) AS basket_size FROM order_category_baskets GROUP BY order_id)
GROUP BY basket_size
