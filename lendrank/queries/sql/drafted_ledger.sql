-- The ledger as it would be categorised if the draft rules went before those in force.
-- uses: classified_ledger
SELECT * EXCLUDE (predicted_category), l.predicted_category AS current_category,
    coalesce((
        SELECT arg_min(category, rule_id) FROM draft_rules d
        WHERE contains(lower(l.narration_raw), lower(keyword)) AND (d.direction IS NULL OR d.direction = l.direction)
    ), l.predicted_category) AS predicted_category
FROM classified_ledger l
