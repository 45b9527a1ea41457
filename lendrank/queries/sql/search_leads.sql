-- uses: leads
SELECT customer_id, row_number() OVER (ORDER BY rank) AS list_no, rank, lead_priority_score, estimated_monthly_income,
    occupation_type
FROM leads WHERE preferred_product = 'personal' AND estimated_monthly_income >= 100000 AND applied_flag = 0
QUALIFY list_no <= 10
