-- uses: leads
SELECT customer_id, rank, percentile, lead_priority_score, preferred_product,
    row_number() OVER (PARTITION BY preferred_product ORDER BY rank) AS product_rank
FROM leads WHERE rank <= n // 5
