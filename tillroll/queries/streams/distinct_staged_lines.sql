-- The staged lines, each once.
-- uses: stg_order_items
SELECT DISTINCT * FROM stg_order_items
