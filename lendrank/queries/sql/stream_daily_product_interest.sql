SELECT event_time::DATE AS event_date, coalesce(product_viewed, 'unknown') AS product,
    count(*) FILTER (event_type = 'loan_calculator_used') AS calculator_uses,
    count(*) FILTER (event_type = 'product_page_view') AS page_views,
    coalesce(sum(session_duration_seconds), 0)::BIGINT AS session_seconds
FROM (SELECT DISTINCT * FROM behavioral_log)
WHERE event_type IN ('loan_calculator_used', 'product_page_view') AND event_time IS NOT NULL GROUP BY ALL
