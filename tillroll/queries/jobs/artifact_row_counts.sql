-- Everything that a full refresh stores, with its size.
-- uses: mart_row_counts, extract_row_counts, association_rules
SELECT kind, relation AS artifact, row_count FROM mart_row_counts
UNION ALL SELECT 'model', unnest(['churn_model', 'clv_regressor']), NULL
UNION ALL SELECT 'csv', 'basket_rules', count(*) FROM association_rules
UNION ALL SELECT 'csv', extract_name, row_count FROM extract_row_counts
