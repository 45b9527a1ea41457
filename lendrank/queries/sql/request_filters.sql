-- uses: request_tags, request_constraints
SELECT * FROM request_tags JOIN request_constraints USING (request_id)
