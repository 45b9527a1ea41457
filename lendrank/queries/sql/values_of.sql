-- The model inputs among the given columns, as one row per customer, scope and feature. NaN becomes null.
SELECT customer_id, scope, model_name, feature, nullif(value, 'NaN'::DOUBLE) AS value
FROM (SELECT customer_id, scope, try_cast(COLUMNS(* EXCLUDE (customer_id, scope)) AS DOUBLE) FROM $input)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, scope))))
JOIN model_features USING (feature)
