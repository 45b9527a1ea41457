-- uses: delivered_fields
SELECT line_id, status, CASE WHEN status = 'ok' THEN COLUMNS(* EXCLUDE (line_id, status)) END
FROM (
    SELECT line_id, f[1] AS customer_id, try_cast(f[2] AS INT) AS applied_flag, try_cast(f[3] AS INT) AS converted_flag,
        f[4] AS loan_type, try_cast(f[5] AS DOUBLE) AS application_amount,
        CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'bad_shape'
             WHEN f[1] IS NULL THEN 'missing_key'
             WHEN f[2] NOT IN ('0', '1') OR f[3] NOT IN ('0', '1')
                 OR NOT regexp_full_match(f[5], '-?\d+(\.\d+)?') THEN 'bad_value'
             WHEN f[2] = '0' AND f[3] = '1' THEN 'inconsistent'
             ELSE 'ok' END AS status
    FROM delivered_fields WHERE feed = 'outcomes')
