-- The Mann-Whitney form of ROC AUC, from the mid-ranks of the positives.
-- uses: feature_scores
SELECT
    feature,
    count(*) FILTER (churned = 1) AS positives,
    count(*) FILTER (churned = 0) AS negatives,
    (sum(churned * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY score)
        + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM feature_scores
)
GROUP BY feature
