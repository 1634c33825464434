-- Expected orders in the next 90 days.
-- uses: order_forecasts
SELECT user_id, orders AS expected_orders FROM order_forecasts WHERE days = 90
