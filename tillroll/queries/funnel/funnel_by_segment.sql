-- The funnel by the segment of each session's last signed-in user.
-- uses: numbered_sessions, rfm_user_features
WITH owned AS (
    SELECT
        visit, event_type,
        first(user_id) OVER (PARTITION BY visit ORDER BY user_id IS NULL, created_at DESC, id DESC) AS owner_id
    FROM numbered_sessions
)
SELECT
    CASE WHEN owner_id IS NULL THEN 'anonymous' ELSE coalesce(buyer.user_segment, 'non_buyer') END AS user_segment,
    count(DISTINCT owner_id) AS users,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (event_type = 'product') AS sessions_viewed_product,
    count(DISTINCT visit) FILTER (event_type = 'cart') AS sessions_added_to_cart,
    count(DISTINCT visit) FILTER (event_type = 'purchase') AS sessions_purchased,
    sessions_purchased / sessions AS overall_conversion_rate
FROM owned
LEFT JOIN rfm_user_features AS buyer ON buyer.user_id = owner_id
GROUP BY 1
