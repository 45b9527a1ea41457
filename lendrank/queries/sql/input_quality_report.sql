WITH counts AS (
    SELECT 'customer_master' AS table_name, count(*) AS total_rows,
        count(*) - count(DISTINCT customer_id) AS repeated_id,
        count(*) - (SELECT count(*) FROM customer_master WHERE COLUMNS(* EXCLUDE (existing_loan_types)) IS NOT NULL)
            AS null_value,
        count(*) FILTER (age NOT BETWEEN 21 AND 60) AS age_range,
        count(*) FILTER (bureau_score_proxy NOT BETWEEN 300 AND 900) AS bureau_range,
        count(*) FILTER (declared_annual_income <= 0 OR isnan(declared_annual_income)) AS income_not_positive,
        count(*) FILTER (occupation_type NOT IN ('salaried', 'self_employed', 'business_owner')) AS occupation_value
    FROM customer_master
    UNION ALL BY NAME
    SELECT 'transaction_ledger' AS table_name, count(*) AS total_rows,
        count(*) - count(DISTINCT transaction_id) AS repeated_id,
        count(*) - (SELECT count(*) FROM transaction_ledger WHERE COLUMNS(* EXCLUDE (true_category)) IS NOT NULL)
            AS null_value,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_master)) AS unknown_customer,
        count(*) FILTER (txn_date NOT BETWEEN '2024-01-01' AND '2025-06-30') AS date_range,
        count(*) FILTER (direction NOT IN ('credit', 'debit')) AS direction_value,
        count(*) FILTER (direction = 'credit' AND amount < 0 OR direction = 'debit' AND amount > 0) AS sign_mismatch
    FROM transaction_ledger
    UNION ALL BY NAME
    SELECT 'behavioral_log' AS table_name, count(*) AS total_rows,
        count(*) - count(DISTINCT event_id) AS repeated_id,
        count(*) - (SELECT count(*) FROM behavioral_log WHERE COLUMNS(*) IS NOT NULL) AS null_value,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_master)) AS unknown_customer,
        count(*) FILTER (event_time::DATE NOT BETWEEN '2025-01-01' AND '2025-06-30') AS date_range,
        count(*) FILTER (event_type NOT IN (
            'app_login', 'loan_calculator_used', 'product_page_view', 'customer_care_chat', 'sms_click'))
            AS event_value,
        count(*) FILTER (product_viewed NOT IN ('personal', 'home', 'auto', 'mortgage', 'none')) AS product_value,
        count(*) FILTER (session_duration_seconds < 0) AS negative_duration
    FROM behavioral_log
    UNION ALL BY NAME
    SELECT 'loan_outcomes' AS table_name, count(*) AS total_rows,
        count(*) - count(DISTINCT customer_id) AS repeated_id,
        count(*) - (SELECT count(*) FROM loan_outcomes WHERE COLUMNS(*) IS NOT NULL) AS null_value,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_master)) AS unknown_customer,
        count(*) FILTER (applied_flag NOT IN (0, 1) OR converted_flag NOT IN (0, 1)) AS flag_value,
        count(*) FILTER (converted_flag = 1 AND applied_flag = 0) AS converted_without_applying
    FROM loan_outcomes
)
SELECT table_name, check_name, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE bad_rows)
