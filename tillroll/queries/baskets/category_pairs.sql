-- Co-purchases of every unordered pair of categories.
-- uses: category_affinity_matrix
SELECT * EXCLUDE (lift) FROM category_affinity_matrix WHERE category_a < category_b
