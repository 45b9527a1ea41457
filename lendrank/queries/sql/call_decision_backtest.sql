-- uses: lead_advice
SELECT call_decision, next_action, count(*) AS lead_count, avg(intent_probability) AS mean_intent,
    avg(applied_flag) AS application_rate, avg(converted_flag) AS conversion_rate
FROM leads JOIN lead_advice USING (customer_id) GROUP BY ALL
