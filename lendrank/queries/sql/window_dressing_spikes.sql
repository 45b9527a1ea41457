-- uses: classified_ledger, monthly_cash_flow
SELECT DISTINCT transaction_id, customer_id, txn_date, amount, usual_monthly_credit,
    amount / usual_monthly_credit AS credit_multiple, predicted_category = 'window_dressing' AS caught_by_rules
FROM classified_ledger JOIN (
    SELECT customer_id, avg(credit_total) AS usual_monthly_credit
    FROM monthly_cash_flow WHERE month_start < '2025-06-01' GROUP BY customer_id
) USING (customer_id)
WHERE direction = 'credit' AND txn_date BETWEEN '2025-06-23' AND '2025-06-27'
    AND usual_monthly_credit > 0 AND amount >= 1.5 * usual_monthly_credit
