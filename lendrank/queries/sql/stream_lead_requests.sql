-- uses: answer_lead_requests
SELECT request_id, coalesce(list_no, 0) AS list_no, customer_id, rank
FROM lead_requests LEFT JOIN answer_lead_requests USING (request_id)
