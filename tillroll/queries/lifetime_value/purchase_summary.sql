-- The input of the probabilistic models.
-- uses: complete_cases
SELECT user_id, frequency - 1 AS x, tenure_days AS t_x, recency_days + tenure_days AS t_obs, avg_order_value AS m
FROM complete_cases
WHERE avg_order_value > 0
