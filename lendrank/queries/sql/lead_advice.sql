-- uses: leads
SELECT customer_id,
    concat_ws('|',
        CASE WHEN i >= 0.8 THEN 'very_engaged' WHEN i >= 0.6 THEN 'researching' END,
        CASE WHEN a >= 0.7 THEN 'excellent_capacity' WHEN a >= 0.5 THEN 'healthy_capacity' END,
        CASE WHEN income >= 200000 THEN 'high_income' END,
        CASE WHEN product_fit_multiplier > 1.1 THEN 'product_affinity' END) AS strengths,
    concat_ws('|',
        CASE WHEN i < 0.4 THEN 'low_intent' END,
        CASE WHEN a < 0.4 THEN 'low_affordability' END,
        CASE WHEN income < 120000 THEN 'low_income' END,
        CASE WHEN (i < 0.4 OR a < 0.4 OR income < 120000) IS NOT TRUE THEN 'no_risk' END) AS risks,
    CASE WHEN i > 0.75 AND a > 0.6 THEN 'preapproved_offer_24h' WHEN i > 0.6 THEN 'offer_and_callback'
        ELSE 'digital_nurture' END AS next_action,
    CASE WHEN i > 0.7 AND a > 0.5 THEN 'call_today' WHEN i > 0.45 THEN 'follow_up_this_week'
        ELSE 'nurture' END AS call_decision
FROM (SELECT *, intent_probability AS i, affordability_score AS a, estimated_monthly_income AS income FROM leads)
