-- uses: affordability_features, intent_features
SELECT * FROM affordability_features JOIN intent_features USING (customer_id)
