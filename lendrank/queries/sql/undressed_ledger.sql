-- uses: classified_ledger
SELECT * FROM classified_ledger WHERE predicted_category <> 'window_dressing'
