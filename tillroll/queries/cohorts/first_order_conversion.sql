-- Accounts and buyers per sign-up month and channel, by the days from the sign-up to the first valid line.
-- uses: dated_lines
SELECT
    date_trunc('month', created_at)::DATE AS signup_month,
    traffic_source,
    count(*) AS accounts,
    count(first_date) AS buyers,
    count(*) FILTER (first_date BETWEEN created_at::DATE AND created_at::DATE + 30) AS quick_buyers,
    count(*) FILTER (first_date < created_at::DATE) AS earlier_buyers,
    buyers / accounts AS conversion_rate
FROM users
LEFT JOIN (SELECT user_id, min(line_date) AS first_date FROM dated_lines GROUP BY user_id) ON user_id = id
GROUP BY 1, 2
