-- uses: leads, explain_leads
SELECT customer_id, rank,
    arg_min(feature, driver_no) FILTER (driver_list = 'affordability_drivers') AS affordability_obstacle,
    arg_min(contribution, driver_no) FILTER (driver_list = 'affordability_drivers') AS affordability_effect,
    arg_min(feature, driver_no) FILTER (driver_list = 'intent_drivers') AS intent_obstacle,
    arg_min(contribution, driver_no) FILTER (driver_list = 'intent_drivers') AS intent_effect
FROM leads LEFT JOIN (SELECT * FROM explain_leads WHERE direction = 'negative') USING (customer_id)
WHERE rank > n // 5 GROUP BY customer_id, rank
