-- Buyers and revenue per category.
-- uses: valid_order_lines
SELECT category, count(DISTINCT user_id) AS users, sum(sale_price) AS gmv FROM valid_order_lines GROUP BY ALL
