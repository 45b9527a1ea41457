-- uses: intent_scores
SELECT customer_id, occupation_type, intent_probability AS p, applied_flag AS y
FROM intent_scores JOIN loan_outcomes USING (customer_id) JOIN customer_master USING (customer_id)
WHERE applied_flag IN (0, 1)
