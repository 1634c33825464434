-- Each valid line on its side of the cutoff.
-- uses: dated_lines
SELECT order_item_id, order_id, user_id, line_date, cutoff, if(line_date < cutoff, 'history', 'future') AS period
FROM dated_lines
