-- uses: income_estimates, intent_scores, affordability_features
SELECT *, 'current' AS scope, [1.15, 1.05, 1.10] AS fit
FROM income_estimates JOIN intent_scores USING (customer_id) JOIN affordability_features USING (customer_id)
JOIN (SELECT customer_id, existing_loan_count, city_tier FROM customer_master) USING (customer_id)
LEFT JOIN loan_outcomes USING (customer_id)
