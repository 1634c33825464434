-- The RFM mart of the current lines, beside each buyer's segment in the snapshot without repeated rows.
-- uses: current_order_lines
WITH snapshot AS (SELECT DISTINCT * FROM order_items)
SELECT new.*, old.user_segment AS previous_segment
FROM (WITH order_items AS (SELECT * FROM current_order_lines) SELECT * FROM ({{rfm_user_features}})) AS new
LEFT JOIN (WITH order_items AS (SELECT * FROM snapshot) SELECT * FROM ({{rfm_user_features}})) AS old USING (user_id)
