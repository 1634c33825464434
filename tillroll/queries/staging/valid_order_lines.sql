-- The staged lines that count as sales. The comparison also drops a null status.
-- uses: stg_order_items
SELECT * FROM stg_order_items WHERE order_item_status <> 'Cancelled'
