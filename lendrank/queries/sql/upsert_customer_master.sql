-- uses: load_customer_csv
WITH winners AS (
    SELECT l.* EXCLUDE (status) FROM load_customer_csv l JOIN inbound_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT * EXCLUDE (line_id),
    if(customer_id IN (SELECT customer_id FROM customer_master), 'updated', 'inserted') AS change_kind,
    line_id AS source_line_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM customer_master ANTI JOIN winners USING (customer_id)
