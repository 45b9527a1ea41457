-- uses: delivered_fields
SELECT line_id, status, CASE WHEN status = 'ok' THEN COLUMNS(* EXCLUDE (line_id, status)) END
FROM (
    SELECT line_id, f[1] AS event_id, f[2] AS customer_id, try_cast(f[3] AS TIMESTAMP) AS event_time,
        f[4] AS event_type, f[5] AS product_viewed, try_cast(f[6] AS INT) AS session_duration_seconds,
        CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
             WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_key'
             WHEN strftime(event_time, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[3]
                 OR NOT regexp_full_match(f[6], '-?\d{1,9}') THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM delivered_fields WHERE feed = 'behavior')
