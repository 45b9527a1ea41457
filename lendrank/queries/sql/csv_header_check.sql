SELECT line_id, feed, file_name, coalesce(array_to_string(names, ','), '') AS normalized_header,
    len([name FOR name IN expected IF NOT list_contains(names, name)])::INT AS missing_count,
    len([name FOR name IN list_distinct(names) IF NOT list_contains(expected, name)])::INT AS extra_count,
    names = expected AS matches_schema
FROM (
    SELECT *, [replace(replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_'), '.', '')
        FOR name IN coalesce(string_split(nullif(raw_line, ''), ','), [])] AS names
    FROM inbound_lines WHERE line_no = 1)
JOIN (VALUES
    ('ledger', ['transaction_id', 'customer_id', 'txn_date', 'amount', 'direction', 'channel', 'narration_raw',
        'true_category']),
    ('behavior', ['event_id', 'customer_id', 'event_time', 'event_type', 'product_viewed', 'session_duration_seconds']),
    ('customers', ['customer_id', 'age', 'occupation_type', 'employment_tenure_months', 'city_tier',
        'declared_annual_income', 'existing_loan_count', 'existing_loan_types', 'residence_type',
        'relationship_tenure_years', 'bureau_score_proxy']),
    ('outcomes', ['customer_id', 'applied_flag', 'converted_flag', 'loan_type', 'application_amount'])
) feeds(feed, expected) USING (feed)
