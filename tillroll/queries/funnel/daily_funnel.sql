-- Distinct events and sessions per date and traffic source.
-- uses: numbered_sessions
SELECT
    created_at::DATE AS event_date, traffic_source,
    count(DISTINCT id) AS event_count,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (event_type = 'product') AS sessions_viewed_product,
    count(DISTINCT visit) FILTER (event_type = 'cart') AS sessions_added_to_cart,
    count(DISTINCT visit) FILTER (event_type = 'purchase') AS sessions_purchased
FROM numbered_sessions
GROUP BY ALL
