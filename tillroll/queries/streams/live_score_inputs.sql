-- The complete buyers, with three of their features as of the day after their own latest line.
-- uses: dated_lines
SELECT
    user_id,
    max(line_date) + 1 AS as_of_date,
    count(DISTINCT order_id) AS frequency,
    sum(sale_price) * count(*) AS monetary,
    as_of_date - max(ordered_on) AS recency_days
FROM (SELECT *, min(line_date) OVER (PARTITION BY user_id, order_id) AS ordered_on FROM dated_lines)
WHERE country || gender || age || traffic_source IS NOT NULL
GROUP BY user_id
HAVING count(sale_price) > 0
