-- The consequent of the most confident rule that applies to each buyer.
-- uses: association_rules, valid_order_lines
SELECT user_id, consequents[1] AS category, confidence
FROM (SELECT user_id, list(DISTINCT category) AS owned FROM valid_order_lines WHERE category IS NOT NULL GROUP BY ALL)
JOIN association_rules ON list_has_all(owned, antecedents) AND NOT list_has_any(owned, consequents)
WHERE len(consequents) = 1
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(confidence, 9) DESC, consequents) = 1
