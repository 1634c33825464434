-- The mean precision at the scores of the positives.
-- uses: feature_scores
SELECT
    feature,
    count(*) FILTER (churned = 1) AS positives,
    avg(precision_here) FILTER (churned = 1) AS average_precision
FROM (SELECT *, avg(churned) OVER (PARTITION BY feature ORDER BY score DESC) AS precision_here FROM feature_scores)
GROUP BY feature
