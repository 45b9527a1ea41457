-- uses: intent_scores, output_of__values_of__latest__affordability_of__drafted_ledger
SELECT *, output AS estimated_monthly_income, [1.15, 1.05, 1.10] AS fit
FROM latest__affordability_of__drafted_ledger
JOIN output_of__values_of__latest__affordability_of__drafted_ledger USING (customer_id, scope)
JOIN intent_scores USING (customer_id)
JOIN (SELECT customer_id, existing_loan_count FROM customer_master) USING (customer_id)
