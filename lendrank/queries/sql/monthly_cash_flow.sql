SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS n_rows,
    (sum(coalesce(amount, 0)) FILTER (direction = 'credit'))::DECIMAL(28, 2) AS credit_total,
    (sum(coalesce(amount, 0)) FILTER (direction = 'debit'))::DECIMAL(28, 2) AS debit_total
FROM transaction_ledger WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
