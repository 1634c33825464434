-- The overall funnel as one row per stage.
-- uses: funnel_by_source
SELECT *, sessions / nullif(first(sessions) OVER (ORDER BY stage_order), 0) AS session_share
FROM (
    SELECT
        unnest(['Sessions', 'Viewed Product', 'Added to Cart', 'Purchased']) AS stage,
        unnest(range(1, 5)) AS stage_order,
        unnest([sessions, sessions_viewed_product, sessions_added_to_cart, sessions_purchased]) AS sessions
    FROM (SELECT coalesce(sum(COLUMNS('^sessions')), 0)::BIGINT FROM funnel_by_source)
)
