-- The Kaplan-Meier share of buyers with a second order, by days since their first.
-- uses: order_rollup, dated_lines
WITH waits AS (
    SELECT coalesce(dates[2], (SELECT max(line_date) FROM dated_lines)) - dates[1] AS days, len(dates) > 1 AS came_back
    FROM (SELECT list(order_date::DATE ORDER BY order_date) AS dates FROM order_rollup GROUP BY user_id)
)
SELECT *, 1 - product(1 - repeats / waiting) OVER (ORDER BY days) AS repeat_share
FROM (
    SELECT days, (SELECT count(*) FROM waits AS other WHERE other.days >= waits.days) AS waiting, count(*) AS repeats
    FROM waits
    WHERE came_back
    GROUP BY days
)
