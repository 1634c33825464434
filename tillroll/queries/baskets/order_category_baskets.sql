-- The distinct categories of every order.
-- uses: valid_order_lines
SELECT order_id, category FROM valid_order_lines GROUP BY ALL
