-- The funnel in which each step must come at or after the one before.
-- uses: numbered_sessions
WITH viewed AS (
    SELECT *, min(if(event_type = 'product', created_at, NULL)) OVER (PARTITION BY visit) AS view_at
    FROM numbered_sessions
), carted AS (
    SELECT
        *, min(if(event_type = 'cart' AND created_at >= view_at, created_at, NULL)) OVER (PARTITION BY visit) AS cart_at
    FROM viewed
), paths AS (
    SELECT
        visit, traffic_source, browser, view_at, cart_at,
        min(created_at) FILTER (event_type = 'purchase' AND created_at >= cart_at) AS purchase_at
    FROM carted
    GROUP BY ALL
)
SELECT
    traffic_source, browser,
    count(*) AS sessions,
    count(view_at) AS viewed,
    count(cart_at) AS carted_after_view,
    count(purchase_at) AS purchased_after_cart,
    median((epoch_us(purchase_at) - epoch_us(view_at)) / 1e6) AS median_seconds
FROM paths
GROUP BY ALL
