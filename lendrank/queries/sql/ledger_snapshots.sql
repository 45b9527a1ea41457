-- uses: parse_ledger, month_ends
SELECT * FROM parse_ledger JOIN month_ends ON txn_date <= scope
