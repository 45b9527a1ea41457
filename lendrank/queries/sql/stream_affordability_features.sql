-- uses: affordability_features
SELECT * FROM affordability_features
