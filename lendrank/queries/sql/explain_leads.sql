-- uses: feature_contributions
SELECT customer_id, if(model_name = 'income', 'affordability_drivers', 'intent_drivers') AS driver_list,
    row_number() OVER (PARTITION BY customer_id, model_name ORDER BY abs(c.contribution) DESC, feature_no, feature)::INT
        AS driver_no,
    feature, coalesce(display_label, feature) AS label, round(c.contribution, 4) AS contribution,
    if(c.contribution >= 0, 'positive', 'negative') AS direction
FROM feature_contributions c JOIN model_features USING (model_name, feature)
QUALIFY driver_no <= 4
