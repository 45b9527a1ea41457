-- uses: intent_features
SELECT *, n_applied / sum(n_applied) OVER (PARTITION BY preferred_product) AS share_of_preference
FROM (
    SELECT preferred_product, coalesce(loan_type, 'unknown') AS loan_type, count(*) AS n_applied,
        count(*) FILTER (converted_flag = 1) AS n_converted,
        coalesce(sum(application_amount) FILTER (converted_flag = 1 AND isfinite(application_amount)), 0)
            AS converted_amount
    FROM intent_features JOIN loan_outcomes USING (customer_id) WHERE applied_flag = 1 GROUP BY ALL)
