-- uses: values_of__latest__affordability_of__classified_ledger
SELECT * FROM values_of__latest__affordability_of__classified_ledger
