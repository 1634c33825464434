-- The segments within each standard country.
-- uses: rfm_user_detail
SELECT
    country, user_segment,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_of_country,
    avg(frequency) AS avg_frequency,
    sum(monetary) AS gmv,
    median(monetary) AS median_monetary
FROM rfm_user_detail
GROUP BY country, user_segment
