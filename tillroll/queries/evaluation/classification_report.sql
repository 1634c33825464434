-- The report for predicting churn after more than 90 silent days.
-- uses: complete_cases
WITH judged AS (
    SELECT churned_next_90d AS truth, (recency_days > 90)::BIGINT AS guess FROM complete_cases
), classes AS (
    SELECT
        class::VARCHAR AS row_name,
        (SELECT coalesce(avg((truth = class)::INT), 0) FROM judged WHERE guess = class) AS "precision",
        (SELECT coalesce(avg((guess = class)::INT), 0) FROM judged WHERE truth = class) AS recall,
        (SELECT count(*) FROM judged WHERE truth = class) AS support
    FROM (SELECT truth AS class FROM judged UNION SELECT guess FROM judged)
), scored AS (
    SELECT
        row_name, "precision", recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        support
    FROM classes
)
SELECT * FROM scored
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', avg(hit), avg(hit), avg(hit), count(*) FROM (SELECT (truth = guess)::INT AS hit FROM judged)
HAVING count(*) > 0
