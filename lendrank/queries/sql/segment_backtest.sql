-- uses: leads
SELECT dimension, coalesce(nullif(value, ''), 'unknown') AS segment, count(*) AS lead_count,
    count(*) FILTER (rank <= n // 5) AS top_count, top_count / lead_count AS selection_rate,
    avg(converted_flag) FILTER (rank <= n // 5) AS top_conversion, avg(converted_flag) AS segment_conversion,
    (top_conversion / nullif(segment_conversion, 0) - 1) * 100 AS lift_pct
FROM leads UNPIVOT INCLUDE NULLS (value FOR dimension IN (occupation_type, city_tier, preferred_product))
GROUP BY dimension, segment
