-- uses: leads
SELECT ranked_by, top_pct::INT AS top_pct, n * top_pct // 100 AS lead_count,
    count(*) FILTER (place <= n * top_pct // 100 AND converted_flag = 1) AS conversions,
    avg(converted_flag) FILTER (place <= n * top_pct // 100) AS conversion_rate,
    conversions / nullif(count(*) FILTER (converted_flag = 1), 0) AS captured_share
FROM (
    SELECT ranked_by, n, converted_flag, unnest(range(5, 101, 5)) AS top_pct,
        row_number() OVER (PARTITION BY ranked_by ORDER BY signal DESC NULLS LAST, customer_id) AS place
    FROM leads
    UNPIVOT INCLUDE NULLS (signal FOR ranked_by IN (lead_priority_score, intent_probability, affordability_score))) s
GROUP BY ranked_by, s.top_pct, n
