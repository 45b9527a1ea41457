-- uses: income_estimates
SELECT count(*) AS n_customers, avg(abs(miss)) AS mae, 100 * avg(abs(miss / nullif(declared, 0))) AS mape_pct,
    1 - sum(miss ^ 2) / nullif(sum(deviation ^ 2), 0) AS r_squared
FROM (
    SELECT declared_monthly_income AS declared, estimated_monthly_income - declared AS miss,
        declared - avg(declared) OVER () AS deviation
    FROM income_estimates WHERE occupation_type = 'salaried' AND declared_monthly_income IS NOT NULL)
