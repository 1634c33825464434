-- Every subset of every basket, kept if at least one basket in 500 holds it.
-- uses: filled_baskets
WITH subsets AS (
    SELECT list_filter(categories, lambda name, place: (mask >> (place - 1)) & 1 = 1) AS itemset
    FROM (SELECT categories, unnest(range(1, 1::BIGINT << len(categories))) AS mask FROM filled_baskets)
)
SELECT
    itemset,
    len(itemset) AS item_count,
    count(*) AS orders,
    count(*) / (SELECT count(*) FROM filled_baskets) AS support
FROM subsets
GROUP BY itemset
HAVING 500 * count(*) >= (SELECT count(*) FROM filled_baskets)
