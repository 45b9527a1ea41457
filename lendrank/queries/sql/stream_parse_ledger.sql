-- uses: parse_ledger
SELECT DISTINCT * FROM parse_ledger
