-- The eleven features of every id in the given events, with ages measured to the start of the day in `scope`.
WITH aged AS (
    SELECT *, floor((epoch_us(scope::TIMESTAMP) - epoch_us(event_time)) / 86400e6)::BIGINT AS age,
        event_type IN ('loan_calculator_used', 'product_page_view') AS is_intent
    FROM $input WHERE customer_id IS NOT NULL
), favourite AS (
    SELECT customer_id, scope, product_viewed AS product, count(*) AS n
    FROM aged WHERE is_intent AND product_viewed IS NOT NULL GROUP BY customer_id, scope, product_viewed
    QUALIFY row_number() OVER (PARTITION BY customer_id, scope ORDER BY n DESC, product) = 1
)
SELECT customer_id, scope,
    count(*) FILTER (event_type = 'app_login') AS login_count,
    count(*) FILTER (event_type = 'loan_calculator_used' AND age <= 30) AS calculator_use_count_30d,
    count(*) FILTER (event_type = 'loan_calculator_used') AS calculator_use_count_total,
    count(*) FILTER (event_type = 'product_page_view' AND age <= 30) AS product_page_view_count_30d,
    count(*) FILTER (event_type = 'product_page_view') AS product_page_view_count_total,
    count(*) FILTER (event_type = 'customer_care_chat') AS customer_care_chat_count,
    count(*) FILTER (event_type = 'sms_click') AS sms_click_count,
    coalesce(any_value(product), 'none') AS preferred_product,
    coalesce(any_value(n) / count(*) FILTER (is_intent), 0) AS product_view_concentration,
    coalesce(min(age) FILTER (is_intent), 999) AS days_since_last_intent_event,
    avg(session_duration_seconds) AS avg_session_duration
FROM aged LEFT JOIN favourite USING (customer_id, scope) GROUP BY customer_id, scope
