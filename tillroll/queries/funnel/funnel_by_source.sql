-- The funnel counts per known traffic source.
-- uses: purchase_funnel
SELECT traffic_source, sum(COLUMNS('^sessions'))::BIGINT
FROM purchase_funnel
WHERE traffic_source IS NOT NULL
GROUP BY traffic_source
