-- uses: feature_contributions
SELECT model_name, feature, coalesce(display_label, feature) AS label, avg(abs(contribution)) AS mean_abs_contribution,
    row_number() OVER (PARTITION BY model_name ORDER BY mean_abs_contribution DESC, feature_no, feature)::INT
        AS importance_rank
FROM feature_contributions JOIN model_features USING (model_name, feature)
GROUP BY model_name, feature, display_label, feature_no
