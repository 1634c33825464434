-- Every order line whose product and user exist, with their attributes.
SELECT
    line.id AS order_item_id, order_id, user_id, product_id,
    status AS order_item_status, line.created_at AS order_created_at,
    shipped_at, delivered_at, returned_at, sale_price,
    category, department, brand, cost AS product_cost, retail_price,
    country, state, city, age, gender, traffic_source, users.created_at AS user_signup_at
FROM order_items AS line
JOIN users ON users.id = line.user_id
JOIN products ON products.id = line.product_id
