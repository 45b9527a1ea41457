-- uses: intent_features, output_of__intent_inputs
SELECT customer_id, 1 / (1 + exp(-output)) AS intent_probability, preferred_product
FROM intent_features JOIN output_of__intent_inputs USING (customer_id)
