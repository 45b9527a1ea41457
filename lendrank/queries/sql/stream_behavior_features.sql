-- uses: behavior_features
SELECT * FROM behavior_features
