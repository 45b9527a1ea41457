-- The given candidates scored and ranked within each `scope`, under the three product-fit multipliers in `fit`.
SELECT *, row_number() OVER (PARTITION BY scope ORDER BY lead_priority_score DESC NULLS LAST, customer_id) AS rank,
    count(*) OVER (PARTITION BY scope) AS n
FROM (
    SELECT *, estimated_monthly_income * (1 - least(greatest(emi_to_income_ratio, 0), 1)) AS capacity,
        (capacity - min(capacity) OVER peers) / nullif(max(capacity) OVER peers - min(capacity) OVER peers, 0)
            AS affordability_score,
        CASE WHEN preferred_product = 'home' AND rent_to_income_ratio > 0.15 THEN fit[1]
             WHEN preferred_product = 'personal' AND existing_loan_count = 0 THEN fit[2]
             WHEN preferred_product = 'mortgage' AND estimated_monthly_income > 100000 THEN fit[3]
             ELSE 1 END::DOUBLE AS product_fit_multiplier,
        intent_probability * affordability_score * product_fit_multiplier AS lead_priority_score
    FROM $input WINDOW peers AS (PARTITION BY scope))
