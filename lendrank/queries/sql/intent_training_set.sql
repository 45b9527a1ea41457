-- uses: intent_features, fit_category_encoders
WITH coded AS (
    SELECT *, (SELECT map(list(column_name || '=' || category), list(code)) FROM fit_category_encoders) AS codes
    FROM intent_features
)
SELECT coded.* EXCLUDE (preferred_product, occupation_type, city_tier, residence_type, codes),
    codes['preferred_product=' || preferred_product] AS preferred_product_enc,
    codes['occupation_type=' || coalesce(occupation_type, 'nan')] AS occupation_type_enc,
    codes['city_tier=' || coalesce(city_tier, 'nan')] AS city_tier_enc,
    codes['residence_type=' || coalesce(residence_type, 'nan')] AS residence_type_enc,
    applied_flag,
    applied_flag IS NOT NULL AND row_number() OVER (PARTITION BY applied_flag ORDER BY md5('42:' || customer_id))
        <= ceil(count(*) OVER (PARTITION BY applied_flag) / 5) AS is_holdout
FROM coded LEFT JOIN (SELECT * FROM loan_outcomes WHERE applied_flag IN (0, 1)) USING (customer_id)
