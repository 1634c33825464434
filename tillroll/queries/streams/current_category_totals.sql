-- Lines, buyers and revenue per category after all changes.
-- uses: current_order_lines
SELECT category, count(*) AS line_count, count(DISTINCT user_id) AS users, sum(sale_price) AS gmv
FROM (WITH order_items AS (SELECT * FROM current_order_lines) SELECT * FROM ({{valid_order_lines}}))
GROUP BY category
