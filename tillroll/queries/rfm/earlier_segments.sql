-- Each buyer's segment if only the lines before the cutoff existed.
-- uses: dated_lines
WITH history AS (SELECT * FROM order_items WHERE created_at::DATE < (SELECT max(cutoff) FROM dated_lines))
SELECT user_id, user_segment
FROM (WITH order_items AS (SELECT * FROM history) SELECT * FROM ({{rfm_user_features}}))
