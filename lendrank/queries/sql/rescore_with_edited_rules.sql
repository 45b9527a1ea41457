-- uses: leads, ranking_of__drafted_candidates
SELECT customer_id, coalesce(n_changed, 0) AS changed_rows,
    leads.estimated_monthly_income AS current_income, edited.estimated_monthly_income AS edited_income,
    leads.lead_priority_score AS current_score, edited.lead_priority_score AS edited_score,
    leads.rank AS current_rank, edited.rank AS edited_rank, leads.rank - edited.rank AS rank_gain
FROM leads JOIN ranking_of__drafted_candidates edited USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS n_changed FROM drafted_ledger
    WHERE predicted_category <> current_category GROUP BY customer_id
) USING (customer_id)
