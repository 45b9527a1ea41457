-- uses: classified_ledger
SELECT customer_id, coalesce(COLUMNS('^total_'), 0)::DECIMAL(28, 2), COLUMNS('^count_')
FROM (
    SELECT customer_id,
        sum(amount) FILTER (predicted_category = 'bounce') AS total_bounce,
        sum(amount) FILTER (predicted_category = 'emi') AS total_emi,
        sum(amount) FILTER (predicted_category = 'rent') AS total_rent,
        sum(amount) FILTER (predicted_category = 'salary') AS total_salary,
        sum(amount) FILTER (predicted_category = 'window_dressing') AS total_window_dressing,
        sum(amount) FILTER (predicted_category = 'business_income') AS total_business_income,
        sum(amount) FILTER (predicted_category = 'discretionary') AS total_discretionary,
        count(amount) FILTER (predicted_category = 'bounce') AS count_bounce,
        count(amount) FILTER (predicted_category = 'emi') AS count_emi,
        count(amount) FILTER (predicted_category = 'rent') AS count_rent,
        count(amount) FILTER (predicted_category = 'salary') AS count_salary,
        count(amount) FILTER (predicted_category = 'window_dressing') AS count_window_dressing,
        count(amount) FILTER (predicted_category = 'business_income') AS count_business_income,
        count(amount) FILTER (predicted_category = 'discretionary') AS count_discretionary
    FROM classified_ledger WHERE customer_id IS NOT NULL GROUP BY customer_id)
