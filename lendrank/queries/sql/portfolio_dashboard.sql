-- uses: leads
WITH figures AS (
    SELECT count(*) AS lead_count, avg(won) AS baseline_conversion,
        avg(won) FILTER (rank <= greatest(1, round(n / 5))) AS top20_conversion,
        median(estimated_monthly_income) AS median_income, avg(intent_probability) AS mean_intent,
        count(*) FILTER (won = 1) AS converted, count(*) FILTER (applied_flag = 1) AS applied,
        lead_count - applied AS cold
    FROM (SELECT *, if(converted_flag = 1, 1, 0) AS won FROM leads)
)
SELECT if(item IN ('converted', 'applied', 'cold'), 'outcome', 'kpi') AS section, item, value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL
SELECT section, coalesce(nullif(regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''), 'unknown'), count(*)
FROM leads UNPIVOT INCLUDE NULLS (text FOR section IN (preferred_product AS product, occupation_type AS occupation))
GROUP BY ALL
UNION ALL
SELECT 'top_lead', customer_id, lead_priority_score FROM leads WHERE rank <= 10
