-- uses: labelled_intent
SELECT top_pct, count(y) * top_pct // 100 AS n_customers,
    avg(y) FILTER (place <= n * top_pct // 100) AS precision_at_k, avg(y) AS base_rate
FROM unnest([10, 20, 30]) percents(top_pct) LEFT JOIN (
    SELECT y, row_number() OVER (ORDER BY p DESC, customer_id) AS place, count(*) OVER () AS n FROM labelled_intent
) ON true
GROUP BY top_pct
