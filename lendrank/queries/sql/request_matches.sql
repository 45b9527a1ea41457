-- Every lead tested against every request.
-- uses: request_filters, rank_leads
SELECT request_id, lead_limit, row_number() OVER (PARTITION BY request_id ORDER BY rank) AS list_no, l.*
FROM request_filters JOIN rank_leads l
    ON (product IS NULL OR product = preferred_product)
    AND (occupation IS NULL OR occupation = occupation_type)
    AND (min_income IS NULL OR min_income <= estimated_monthly_income)
    AND (max_income IS NULL OR max_income >= estimated_monthly_income)
    AND (applied IS NULL OR applied = applied_flag)
    AND (converted IS NULL OR converted = converted_flag)
