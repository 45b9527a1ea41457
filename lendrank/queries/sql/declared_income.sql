SELECT customer_id, occupation_type,
    if(isfinite(declared_annual_income), declared_annual_income / 12, NULL) AS declared_monthly_income
FROM customer_master
