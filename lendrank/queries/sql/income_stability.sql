-- uses: monthly_cash_flow
SELECT *, coalesce(std_monthly_credit / nullif(avg_monthly_credit, 0), 0) AS income_cv,
    coalesce(1 / nullif(1 + income_cv, 0), 0) AS income_stability_index
FROM (
    SELECT customer_id, count(*) AS n_active_months, avg(credit_total) AS avg_monthly_credit,
        stddev_samp(credit_total) AS std_monthly_credit
    FROM monthly_cash_flow WHERE credit_total IS NOT NULL GROUP BY customer_id)
