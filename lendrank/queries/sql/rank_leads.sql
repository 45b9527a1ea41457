-- uses: leads
SELECT customer_id, rank, percentile, lead_priority_score, intent_probability, affordability_score,
    estimated_monthly_income, preferred_product, product_fit_multiplier, occupation_type, applied_flag, converted_flag
FROM leads
