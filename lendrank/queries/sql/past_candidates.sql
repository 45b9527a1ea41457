-- uses: output_of__values_of__past_affordability, output_of__values_of__past_intent
SELECT customer_id, scope, preferred_product, existing_loan_count, emi_to_income_ratio, rent_to_income_ratio,
    income.output AS estimated_monthly_income, 1 / (1 + exp(-intent.output)) AS intent_probability,
    [1.15, 1.05, 1.10] AS fit
FROM past_affordability JOIN past_intent USING (customer_id, scope)
JOIN output_of__values_of__past_affordability income USING (customer_id, scope)
JOIN output_of__values_of__past_intent intent USING (customer_id, scope)
