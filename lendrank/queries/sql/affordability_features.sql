-- uses: latest__affordability_of__classified_ledger
SELECT * EXCLUDE (scope) FROM latest__affordability_of__classified_ledger
