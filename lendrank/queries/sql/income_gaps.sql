-- uses: income_estimates
SELECT customer_id, declared_monthly_income, estimated_monthly_income,
    (estimated_monthly_income - declared_monthly_income) / nullif(declared_monthly_income, 0) * 100 AS income_gap_pct,
    (income_gap_pct > 15) IS TRUE AS is_understated
FROM income_estimates WHERE occupation_type IS DISTINCT FROM 'salaried'
