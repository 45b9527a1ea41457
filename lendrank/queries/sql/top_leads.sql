-- uses: leads
SELECT customer_id, rank, lead_priority_score, intent_probability, affordability_score, estimated_monthly_income,
    preferred_product
FROM leads WHERE rank <= 10
