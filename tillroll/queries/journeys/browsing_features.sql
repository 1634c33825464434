-- Browsing before the cutoff, for every user with a valid line before it.
-- uses: time_split
WITH buyers AS (SELECT DISTINCT user_id, cutoff FROM time_split WHERE period = 'history'),
visits AS (
    SELECT
        user_id,
        traffic_source,
        min(cutoff - created_at::DATE) AS days_ago,
        'cart' IN list(event_type) AND NOT 'purchase' IN list(event_type) AS is_abandoned,
        count(DISTINCT id) FILTER (event_type = 'product') AS views
    FROM web_events
    JOIN buyers USING (user_id)
    WHERE created_at::DATE < cutoff
    GROUP BY user_id, session_id, traffic_source, browser
)
SELECT
    user_id,
    min(days_ago) AS browsing_recency_days,
    count(days_ago) AS sessions,
    count(*) FILTER (days_ago <= 90) AS recent_sessions,
    count(*) FILTER (traffic_source = 'Email') AS email_sessions,
    count(*) FILTER (is_abandoned) AS abandoned_sessions,
    coalesce(sum(views), 0)::BIGINT AS product_views
FROM buyers
LEFT JOIN visits USING (user_id)
GROUP BY user_id
