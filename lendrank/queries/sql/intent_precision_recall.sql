-- uses: labelled_intent
SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (p >= threshold_pct / 100 AND y = 1) AS true_positives,
    count(*) FILTER (p >= threshold_pct / 100 AND y = 0) AS false_positives,
    count(*) FILTER (p < threshold_pct / 100 AND y = 1) AS false_negatives,
    count(*) FILTER (p < threshold_pct / 100 AND y = 0) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall
FROM range(10, 100, 10) thresholds(threshold_pct) LEFT JOIN labelled_intent ON true GROUP BY 1
