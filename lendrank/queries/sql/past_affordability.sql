-- uses: affordability_of__ledger_snapshots
SELECT * FROM affordability_of__ledger_snapshots WHERE scope >= '2025-05-31'
