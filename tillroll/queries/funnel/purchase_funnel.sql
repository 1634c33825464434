-- Sessions per stage and conversion rates, per traffic source and browser.
-- uses: numbered_sessions
SELECT
    traffic_source, browser,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (event_type = 'product') AS sessions_viewed_product,
    count(DISTINCT visit) FILTER (event_type = 'cart') AS sessions_added_to_cart,
    count(DISTINCT visit) FILTER (event_type = 'purchase') AS sessions_purchased,
    sessions_added_to_cart / nullif(sessions_viewed_product, 0) AS view_to_cart_rate,
    sessions_purchased / nullif(sessions_added_to_cart, 0) AS cart_to_purchase_rate,
    sessions_purchased / sessions AS overall_conversion_rate
FROM numbered_sessions
GROUP BY traffic_source, browser
