-- The nine largest countries and categories, and the rest of each in a tenth row.
-- uses: country_distribution, category_distribution
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY users DESC, name NULLS LAST) AS place
    FROM (
        SELECT 'country' AS dimension, country AS name, users FROM country_distribution
        UNION ALL
        SELECT 'category', category, users FROM category_distribution
    )
)
SELECT dimension, least(place, 10) AS display_order, if(place < 10, name, '其他') AS label, sum(users)::BIGINT AS users
FROM ranked
GROUP BY ALL
