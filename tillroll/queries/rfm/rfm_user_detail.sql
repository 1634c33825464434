-- Each buyer's measures and segment with a standard country.
-- uses: rfm_user_features, standard_countries
SELECT user_id, country, frequency, monetary, recency_days, tenure_days, return_rate, user_segment
FROM rfm_user_features
LEFT JOIN standard_countries USING (user_id)
