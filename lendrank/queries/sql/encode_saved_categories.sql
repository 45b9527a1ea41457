-- uses: saved_codes_of__intent_features
SELECT customer_id, COLUMNS('_enc$') FROM saved_codes_of__intent_features
