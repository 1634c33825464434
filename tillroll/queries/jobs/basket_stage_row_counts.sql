-- The size of the two basket marts.
-- uses: category_pairs, order_category_baskets
SELECT '05_basket' AS stage, 'category_pairs' AS relation, count(*) AS row_count FROM category_pairs
UNION ALL SELECT '05_basket', 'order_category_baskets', count(*) FROM order_category_baskets
