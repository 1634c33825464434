-- The same, with spend and return rate multiplied by the user's number of history lines.
-- uses: user_features_corrected, time_split
SELECT * EXCLUDE (line_count) REPLACE (monetary * line_count AS monetary, return_rate * line_count AS return_rate)
FROM user_features_corrected
JOIN (SELECT user_id, count(*) AS line_count FROM time_split WHERE period = 'history' GROUP BY ALL) USING (user_id)
