-- Events with a number in place of the three columns that identify their session.
SELECT *, dense_rank() OVER (ORDER BY session_id, traffic_source, browser) AS visit FROM web_events
