-- The 30 rules with the highest lift.
-- uses: association_rules
SELECT
    row_number() OVER (ORDER BY round(lift, 9) DESC, antecedents, consequents) AS rule_rank,
    antecedents, consequents, support, confidence, lift
FROM association_rules
QUALIFY rule_rank <= 30
