-- The order lines after all changes, one row per id.
SELECT id, order_id, user_id, product_id, status, created_at, shipped_at, delivered_at, returned_at, sale_price
FROM (SELECT * FROM order_items UNION ALL BY NAME SELECT * FROM order_item_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
    AND is_deleted IS NOT TRUE
