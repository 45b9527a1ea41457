-- uses: latest__affordability_of__categorised__merged_ledger
WITH changed AS (SELECT * FROM merged_ledger WHERE change_kind <> 'kept')
SELECT * EXCLUDE (scope), (customer_id IN (
    SELECT customer_id FROM changed
    UNION SELECT customer_id FROM transaction_ledger SEMI JOIN changed USING (transaction_id))) IS TRUE AS was_refreshed
FROM latest__affordability_of__categorised__merged_ledger
