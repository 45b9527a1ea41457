-- uses: categorised__merged_ledger
SELECT transaction_id, customer_id, txn_date, amount, direction, channel, narration_raw, predicted_category, change_kind
FROM categorised__merged_ledger
