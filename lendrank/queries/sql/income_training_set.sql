-- uses: affordability_features, declared_income
SELECT * EXCLUDE (occupation_type),
    is_trusted AND row_number() OVER drawn <= ceil(count(*) OVER (PARTITION BY is_trusted) / 5) AS is_holdout,
    is_holdout AND row_number() OVER drawn <= 500 AS in_importance_sample
FROM (
    SELECT *, (occupation_type = 'salaried' AND declared_monthly_income IS NOT NULL) IS TRUE AS is_trusted
    FROM affordability_features JOIN declared_income USING (customer_id))
WINDOW drawn AS (PARTITION BY is_trusted ORDER BY md5('42:' || customer_id))
