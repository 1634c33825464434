-- The 20 channels with most sessions.
-- uses: purchase_funnel
SELECT row_number() OVER (ORDER BY sessions DESC, traffic_source NULLS LAST, browser NULLS LAST) AS channel_rank, *
FROM purchase_funnel
QUALIFY channel_rank <= 20
