-- uses: delivered_fields
SELECT line_id, status, CASE WHEN status = 'ok' THEN COLUMNS(* EXCLUDE (line_id, status)) END
FROM (
    SELECT line_id, f[1] AS transaction_id, f[2] AS customer_id, try_cast(f[3] AS DATE) AS txn_date,
        try_cast(f[4] AS DECIMAL(18, 2)) AS amount, f[5] AS direction, f[6] AS channel, f[7] AS narration_raw,
        f[8] AS true_category,
        CASE WHEN len(f) IS DISTINCT FROM 8 THEN 'bad_shape'
             WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_key'
             WHEN strftime(txn_date, '%Y-%m-%d') IS DISTINCT FROM f[3]
                 OR NOT regexp_full_match(f[4], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM delivered_fields WHERE feed = 'ledger')
