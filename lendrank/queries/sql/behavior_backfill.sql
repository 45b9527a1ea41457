-- uses: with_defaults__behavior_of__log_snapshots
SELECT * EXCLUDE (age, occupation_type, city_tier, existing_loan_count, residence_type, relationship_tenure_years,
    bureau_score_proxy) RENAME (scope AS as_of_date)
FROM with_defaults__behavior_of__log_snapshots
