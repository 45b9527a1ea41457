-- uses: affordability_features, income_estimates, output_of__values_of__latest__affordability_of__undressed_ledger
SELECT customer_id, removed_rows, estimated_monthly_income, output AS estimate_without,
    (estimated_monthly_income - output) / nullif(output, 0) * 100 AS inflation_pct
FROM affordability_features
JOIN income_estimates USING (customer_id)
JOIN output_of__values_of__latest__affordability_of__undressed_ledger USING (customer_id)
JOIN (
    SELECT customer_id, count(*) AS removed_rows FROM classified_ledger
    WHERE predicted_category = 'window_dressing' GROUP BY customer_id
) USING (customer_id)
WHERE window_dressing_flag = 1
