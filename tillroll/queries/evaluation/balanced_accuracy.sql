-- Both recalls at every number of silent days that occurs.
-- uses: complete_cases
SELECT *, list_avg([recall_churned, recall_retained]) AS balanced_accuracy
FROM (
    SELECT
        threshold,
        (SELECT avg((recency_days >= threshold)::INT) FROM complete_cases WHERE churned_next_90d = 1) AS recall_churned,
        (SELECT avg((recency_days < threshold)::INT) FROM complete_cases WHERE churned_next_90d = 0) AS recall_retained
    FROM (SELECT DISTINCT recency_days AS threshold FROM complete_cases)
)
