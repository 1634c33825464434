-- One row per user and feature.
-- uses: user_features
SELECT user_id, feature, numeric_value, NULL::VARCHAR AS text_value
FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id, country, gender, traffic_source))::DOUBLE FROM user_features)
UNPIVOT INCLUDE NULLS (numeric_value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
UNION ALL
SELECT user_id, feature, NULL, text_value
FROM user_features
UNPIVOT INCLUDE NULLS (text_value FOR feature IN (country, gender, traffic_source))
