-- Lines, revenue and margin at four depths of the catalogue.
-- uses: valid_order_lines
SELECT
    depth,
    if(depth >= 1, department, NULL) AS department,
    if(depth >= 2, category, NULL) AS category,
    if(depth >= 3, brand, NULL) AS brand,
    count(*) AS line_count,
    count(returned_at) AS returned_lines,
    count(*) FILTER (returned_at IS NULL AND sale_price - product_cost IS NULL) AS uncosted_lines,
    round(coalesce(sum(sale_price::DECIMAL(30, 9)), 0), 2)::DOUBLE AS gmv,
    round(coalesce(sum(sale_price::DECIMAL(30, 9)) FILTER (returned_at IS NULL), 0), 2)::DOUBLE AS net_revenue,
    round(
        coalesce(sum((sale_price - product_cost)::DECIMAL(30, 9)) FILTER (returned_at IS NULL), 0), 2
    )::DOUBLE AS gross_margin
FROM (SELECT *, unnest(range(4)) AS depth FROM valid_order_lines)
GROUP BY 1, 2, 3, 4
