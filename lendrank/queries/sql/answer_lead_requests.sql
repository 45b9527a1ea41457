-- uses: request_matches
SELECT request_id, list_no, customer_id, rank, intent_probability, affordability_score, estimated_monthly_income,
    preferred_product
FROM request_matches WHERE list_no <= lead_limit
