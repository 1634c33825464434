-- For every order, whether it holds each of all categories.
-- uses: filled_baskets, category_support
SELECT order_id, [list_contains(categories, name) FOR name IN all_categories] AS present
FROM (SELECT *, (SELECT list(category ORDER BY category) FROM category_support) AS all_categories FROM filled_baskets)
