-- uses: drafted_ledger
SELECT current_category, predicted_category AS draft_category, count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    count(*) FILTER (true_category = predicted_category AND true_category <> current_category) AS n_fixed,
    count(*) FILTER (true_category <> predicted_category AND true_category = current_category) AS n_broken
FROM drafted_ledger
GROUP BY ALL
