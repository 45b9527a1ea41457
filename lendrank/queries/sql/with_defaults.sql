-- The given behaviour features on the whole customer base, with the defaults and the profile.
-- uses: customer_months
SELECT customer_id, scope,
    coalesce(COLUMNS('(login|use|view|chat|click)_count'), 0),
    coalesce(preferred_product, 'none') AS preferred_product,
    coalesce(product_view_concentration, 0) AS product_view_concentration,
    coalesce(nullif(days_since_last_intent_event, 0), 999) AS days_since_last_intent_event,
    coalesce(avg_session_duration, 0) AS avg_session_duration,
    age, occupation_type, city_tier, existing_loan_count, residence_type, relationship_tenure_years, bureau_score_proxy
FROM customer_months LEFT JOIN $input USING (customer_id, scope)
