-- uses: intent_features
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
    count(*) AS n_customers
FROM (
    SELECT coalesce(COLUMNS(['preferred_product', 'occupation_type', 'city_tier', 'residence_type']), 'nan')
    FROM intent_features
) UNPIVOT (category FOR column_name IN (preferred_product, occupation_type, city_tier, residence_type))
GROUP BY column_name, category
