-- The given rows of the last scope, the observation end.
SELECT * FROM $input WHERE scope = '2025-06-30'
