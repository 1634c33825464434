-- The weighted mean of the user's and the population's order value under the published Gamma-Gamma estimates.
-- uses: purchase_summary
SELECT user_id, trust * m + (1 - trust) * 6.25 * 15.44 / (3.74 - 1) AS expected_order_value
FROM (SELECT *, 6.25 * x / (6.25 * x + 3.74 - 1) AS trust FROM purchase_summary)
