-- The given rows with their four text features under the saved intent model's codes.
SELECT * EXCLUDE (known),
    coalesce(list_position(known['preferred_product_enc'], preferred_product), 0) - 1 AS preferred_product_enc,
    coalesce(list_position(known['occupation_type_enc'], coalesce(occupation_type, 'nan')), 0) - 1
        AS occupation_type_enc,
    coalesce(list_position(known['city_tier_enc'], coalesce(city_tier, 'nan')), 0) - 1 AS city_tier_enc,
    coalesce(list_position(known['residence_type_enc'], coalesce(residence_type, 'nan')), 0) - 1 AS residence_type_enc
FROM (SELECT *, (SELECT map(list(feature), list(categories)) FROM model_features) AS known FROM $input)
