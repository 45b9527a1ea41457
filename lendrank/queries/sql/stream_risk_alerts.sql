-- uses: parse_ledger
SELECT DISTINCT transaction_id, predicted_category AS alert_kind, customer_id, txn_date, amount, occupation_type,
    existing_loan_count
FROM parse_ledger JOIN customer_master USING (customer_id) WHERE predicted_category IN ('bounce', 'window_dressing')
