-- Every customer's twelve features within each `scope` of the given parsed ledger rows.
-- uses: customer_months
WITH stability AS (
    SELECT customer_id, scope, avg(credit) AS avg_monthly_credit, nullif(sum(credit), 0)::DOUBLE AS total_credit,
        coalesce(stddev_samp(credit) / nullif(avg(credit), 0), 0) AS income_cv
    FROM (
        SELECT customer_id, scope, date_trunc('month', txn_date), sum(coalesce(amount, 0)) AS credit
        FROM $input WHERE direction = 'credit' AND txn_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), features AS (
    SELECT customer_id, scope, avg_monthly_credit, income_cv, 1 / nullif(1 + income_cv, 0) AS income_stability_index,
        abs(sum(amount) FILTER (predicted_category = 'emi')) / total_credit AS emi_to_income_ratio,
        abs(sum(amount) FILTER (predicted_category = 'rent')) / total_credit AS rent_to_income_ratio,
        abs(sum(amount) FILTER (predicted_category = 'discretionary')) / total_credit AS discretionary_to_income_ratio,
        count(amount) FILTER (predicted_category = 'bounce') AS bounce_count,
        (count(amount) FILTER (predicted_category = 'window_dressing') > 0)::INT AS window_dressing_flag,
        count(amount) AS total_txn_count,
        avg(abs(amount)) AS avg_txn_amount,
        count(amount) FILTER (predicted_category = 'salary') AS count_salary,
        count(amount) FILTER (predicted_category = 'business_income') AS count_business_income
    FROM stability JOIN $input USING (customer_id, scope)
    GROUP BY customer_id, scope, avg_monthly_credit, income_cv, total_credit
)
SELECT customer_id, scope, coalesce(COLUMNS(* EXCLUDE (customer_id, scope)), 0)
FROM (SELECT customer_id, scope FROM customer_months)
LEFT JOIN features USING (customer_id, scope)
