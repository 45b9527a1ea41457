-- uses: delivered_fields
SELECT line_id, status, CASE WHEN status = 'ok' THEN COLUMNS(* EXCLUDE (line_id, status)) END
FROM (
    SELECT line_id, f[1] AS customer_id, try_cast(f[2] AS INT) AS age, f[3] AS occupation_type,
        try_cast(f[4] AS INT) AS employment_tenure_months, f[5] AS city_tier,
        try_cast(f[6] AS DOUBLE) AS declared_annual_income, try_cast(f[7] AS INT) AS existing_loan_count,
        f[8] AS existing_loan_types, f[9] AS residence_type, try_cast(f[10] AS DOUBLE) AS relationship_tenure_years,
        try_cast(f[11] AS INT) AS bureau_score_proxy,
        CASE WHEN len(f) IS DISTINCT FROM 11 THEN 'bad_shape'
             WHEN f[1] IS NULL THEN 'missing_key'
             WHEN false IN [regexp_full_match(x, '-?\d{1,9}') FOR x IN [f[2], f[4], f[7], f[11]]]
                 OR false IN [regexp_full_match(x, '-?\d+(\.\d+)?') FOR x IN [f[6], f[10]]] THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM delivered_fields WHERE feed = 'customers')
