-- Every order with its buyer's events of the 720 hours up to it.
-- uses: order_rollup
SELECT
    placed.user_id,
    order_id,
    order_date,
    order_value,
    first(traffic_source ORDER BY created_at, id) AS first_touch_source,
    last(traffic_source ORDER BY created_at, id) AS last_touch_source,
    count(DISTINCT id) AS touch_events
FROM order_rollup AS placed
LEFT JOIN web_events AS touch
    ON touch.user_id = placed.user_id
    AND traffic_source IS NOT NULL
    AND created_at BETWEEN order_date - INTERVAL 720 HOURS AND order_date
GROUP BY ALL
