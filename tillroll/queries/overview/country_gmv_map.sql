-- Buyers and revenue per known standard country.
-- uses: rfm_metrics, standard_countries
SELECT country, count(*) AS users, coalesce(sum(monetary), 0) AS gmv
FROM rfm_metrics
JOIN standard_countries USING (user_id)
WHERE country IS NOT NULL
GROUP BY country
