-- The given ledger rows with the rules that match each narration, and the category of the first.
SELECT *, coalesce(
    ['bounce', 'emi', 'rent', 'salary', 'window_dressing', 'business_income'][list_position(rule_matches, true)],
    'discretionary') AS predicted_category
FROM (
    SELECT *, [
        regexp_matches(narration_raw, '(?i)RETURN|INSUFFICIENT|BOUNCE'),
        regexp_matches(narration_raw, '(?i)(^|[^\pL\pN_])EMI($|[^\pL\pN_])|LOAN\p{Nd}|ECS-EMI'),
        regexp_matches(narration_raw, '(?i)(^|[^\pL\pN_])RENT($|[^\pL\pN_])|LANDLORD'),
        regexp_matches(narration_raw, '(?i)(^|[^\pL\pN_])(SAL|SALARY)($|[^\pL\pN_])|SALARY CREDIT'),
        regexp_matches(narration_raw, '(?i)TRANSFER-IN'),
        regexp_matches(narration_raw, '(?i)CLIENTPAY|BUSINESS RECEIPT')] AS rule_matches
    FROM $input)
