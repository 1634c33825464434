-- The stages that each session reached.
SELECT
    session_id, traffic_source, browser,
    count(*) FILTER (event_type = 'product') > 0 AS viewed_product,
    count(*) FILTER (event_type = 'cart') > 0 AS added_to_cart,
    count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM web_events
GROUP BY ALL
