-- uses: classified_ledger
SELECT customer_id,
    count(*) FILTER (predicted_category = 'bounce') AS bounce_count_total,
    count(*) FILTER (predicted_category = 'bounce' AND txn_date BETWEEN '2025-04-02' AND '2025-06-30')
        AS bounce_count_90d,
    max(txn_date) FILTER (predicted_category = 'bounce') AS last_bounce_date,
    (count(*) FILTER (predicted_category = 'window_dressing') > 0)::INT AS window_dressing_flag,
    abs(coalesce(sum(amount) FILTER (direction = 'debit'), 0))::DOUBLE
        / nullif(sum(amount) FILTER (direction = 'credit'), 0) AS debit_to_credit_ratio
FROM customer_master LEFT JOIN (SELECT * FROM classified_ledger WHERE amount IS NOT NULL) USING (customer_id)
GROUP BY customer_id
