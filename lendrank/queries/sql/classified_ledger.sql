-- uses: categorised__transaction_ledger
SELECT *, DATE '2025-06-30' AS scope FROM categorised__transaction_ledger
