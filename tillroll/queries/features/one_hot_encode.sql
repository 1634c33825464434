-- One block per text feature over the values of the complete users, then the eight numbers.
-- uses: complete_cases, ml_churn_clv_features
SELECT
    user_id,
    [(known IS NOT DISTINCT FROM country)::DOUBLE FOR known IN countries]
    || [(known IS NOT DISTINCT FROM gender)::DOUBLE FOR known IN genders]
    || [(known IS NOT DISTINCT FROM traffic_source)::DOUBLE FOR known IN sources]
    || [frequency, monetary, avg_order_value, recency_days, tenure_days, avg_categories_per_order, return_rate, age]
        AS features
FROM (
    SELECT
        *,
        (SELECT list_sort(list(DISTINCT country)) FROM complete_cases) AS countries,
        (SELECT list_sort(list(DISTINCT gender)) FROM complete_cases) AS genders,
        (SELECT list_sort(list(DISTINCT traffic_source)) FROM complete_cases) AS sources
    FROM ml_churn_clv_features
)
