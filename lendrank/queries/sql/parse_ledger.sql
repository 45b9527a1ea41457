-- uses: classified_ledger
SELECT transaction_id, customer_id, txn_date, amount, direction, channel, narration_raw, predicted_category
FROM classified_ledger
