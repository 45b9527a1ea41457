-- uses: affordability_of__ledger_snapshots
SELECT * RENAME (scope AS as_of_date) FROM affordability_of__ledger_snapshots
