-- The rows that each check of the sources finds.
WITH split_sessions AS (
    SELECT session_id FROM web_events WHERE session_id IS NOT NULL
    GROUP BY session_id HAVING count(DISTINCT (traffic_source, browser)) > 1
), findings AS (
    SELECT 'order_items' AS table_name, count(*) AS total_rows, MAP {
        'repeated': count(*) - count(DISTINCT id),
        'unknown_user': count(*) - count(*) FILTER (user_id IN (SELECT id FROM users)),
        'unknown_product': count(*) - count(*) FILTER (product_id IN (SELECT id FROM products)),
        'null_status': count(*) - count(status),
        'null_price': count(*) - count(sale_price)
    } AS failed
    FROM order_items
    UNION ALL
    SELECT 'products', count(*), MAP {'null_category': count(*) - count(category)} FROM products
    UNION ALL
    SELECT 'users', count(*), MAP {'incomplete': count(*) - count(country || gender || age || traffic_source)}
    FROM users
    UNION ALL
    SELECT 'web_events', count(*), MAP {
        'repeated': count(*) - count(DISTINCT id),
        'null_session': count(*) - count(session_id),
        'split_session': count(*) FILTER (session_id IN (SELECT session_id FROM split_sessions))
    }
    FROM web_events
)
SELECT table_name, unnest(map_keys(failed)) AS check_name, unnest(map_values(failed)) AS failed_rows, total_rows
FROM findings
