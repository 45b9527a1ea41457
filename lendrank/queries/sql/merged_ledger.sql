-- uses: load_ledger_csv
WITH winners AS (
    SELECT l.* EXCLUDE (line_id, status) FROM load_ledger_csv l JOIN inbound_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_ledger), 'updated', 'inserted') AS change_kind,
    DATE '2025-06-30' AS scope
FROM winners
UNION
SELECT *, 'kept', DATE '2025-06-30' FROM transaction_ledger ANTI JOIN winners USING (transaction_id)
