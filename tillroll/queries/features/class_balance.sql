-- Size, share and balancing weight of each churn class.
-- uses: complete_cases
SELECT *, users / sum(users) OVER () AS user_share, sum(users) OVER () / (count(*) OVER () * users) AS weight
FROM (SELECT churned_next_90d, count(*) AS users FROM complete_cases GROUP BY ALL)
