-- Three months of expected spend, discounted by 1% a month.
-- uses: order_forecasts, expected_order_value
SELECT user_id, greatest(0, sum(expected_order_value * orders_in_month / pow(1.01, days / 30))) AS clv
FROM (
    SELECT *, orders - lag(orders, 1, 0) OVER (PARTITION BY user_id ORDER BY days) AS orders_in_month
    FROM order_forecasts
)
JOIN expected_order_value USING (user_id)
GROUP BY user_id
