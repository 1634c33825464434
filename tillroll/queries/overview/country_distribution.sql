-- Buyers and revenue per stored country.
-- uses: valid_order_lines
SELECT country, count(DISTINCT user_id) AS users, sum(sale_price) AS gmv FROM valid_order_lines GROUP BY ALL
