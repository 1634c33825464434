-- The retention mart of the current lines against that of the snapshot.
-- uses: current_order_lines, cohort_retention
SELECT
    cohort_month, months_since_signup, new.active_users, new.cohort_users, new.retention_rate,
    old.active_users AS previous_active_users,
    CASE
        WHEN new.active_users IS NULL THEN 'deleted'
        WHEN old.active_users IS NULL THEN 'inserted'
        WHEN new.active_users <> old.active_users OR new.cohort_users <> old.cohort_users THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM (WITH order_items AS (SELECT * FROM current_order_lines) SELECT * FROM ({{cohort_retention}})) AS new
FULL JOIN cohort_retention AS old USING (cohort_month, months_since_signup)
