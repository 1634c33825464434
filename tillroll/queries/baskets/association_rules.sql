-- Every split of a frequent set with a lift of at least 1.
-- uses: frequent_itemsets, filled_baskets
WITH splits AS (
    SELECT
        given.itemset AS antecedents, implied.itemset AS consequents,
        given.support AS a, implied.support AS c, whole.support AS s
    FROM frequent_itemsets AS whole
    JOIN frequent_itemsets AS given ON list_has_all(whole.itemset, given.itemset)
    JOIN frequent_itemsets AS implied
        ON implied.itemset = list_filter(whole.itemset, lambda name: NOT list_contains(given.itemset, name))
    WHERE whole.orders * (SELECT count(*) FROM filled_baskets) >= given.orders * implied.orders
)
SELECT
    antecedents, consequents,
    a AS antecedent_support, c AS consequent_support, s AS support,
    s / a AS confidence,
    s / (a * c) AS lift,
    1::DOUBLE AS representativity,
    s - a * c AS leverage,
    if(s = a, 'infinity'::DOUBLE, (1 - c) / nullif(1 - confidence, 0)) AS conviction,
    coalesce(leverage / nullif(greatest(s * (1 - a), a * (c - s)), 0), 0) AS zhangs_metric,
    s / (a + c - s) AS jaccard,
    coalesce((confidence - c) / nullif(1 - c, 0), 0) AS certainty,
    (s / a + s / c) / 2 AS kulczynski
FROM splits
