-- uses: leads
SELECT customer_id,
    CASE WHEN 2 * lead_priority_score >= 0.65 THEN 'high' WHEN 2 * lead_priority_score >= 0.4 THEN 'mid' ELSE 'low' END
        AS priority_band,
    CASE WHEN intent_probability >= 0.65 THEN 'high' WHEN intent_probability >= 0.4 THEN 'mid' ELSE 'low' END
        AS intent_band,
    CASE WHEN affordability_score >= 0.65 THEN 'high' WHEN affordability_score >= 0.4 THEN 'mid' ELSE 'low' END
        AS affordability_band,
    CASE WHEN converted_flag <> 0 THEN 'converted' WHEN applied_flag <> 0 THEN 'applied' ELSE 'none' END
        AS outcome_label,
    CASE occupation_type WHEN 'salaried' THEN 'Salaried' WHEN 'self_employed' THEN 'Self-employed'
        WHEN 'business_owner' THEN 'Business owner' ELSE occupation_type END AS occupation_label
FROM leads
