-- uses: classified_ledger
SELECT rule_no, category,
    count(*) FILTER (matched) AS matched_rows,
    count(*) FILTER (won) AS won_rows,
    matched_rows - won_rows AS shadowed_rows,
    count(*) FILTER (won AND true_category <> category) AS wrong_label_rows,
    count(*) FILTER (won AND direction = wrong_direction) AS wrong_direction_rows
FROM (
    SELECT *, predicted_category = category AS won, if(rule_no = 7, won, rule_matches[rule_no]) AS matched
    FROM classified_ledger RIGHT JOIN (VALUES
        (1, 'bounce', 'credit'), (2, 'emi', 'credit'), (3, 'rent', 'credit'), (4, 'salary', 'debit'),
        (5, 'window_dressing', 'debit'), (6, 'business_income', 'debit'), (7, 'discretionary', 'credit')
    ) rules(rule_no, category, wrong_direction) ON true)
GROUP BY rule_no, category
