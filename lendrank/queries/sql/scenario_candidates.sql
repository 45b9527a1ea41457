-- uses: leads
SELECT * EXCLUDE (scope, fit, capacity, affordability_score, product_fit_multiplier, lead_priority_score, rank, n),
    rank AS current_rank, unnest(['current', 'flat', 'doubled']) AS scope,
    unnest([[1.15, 1.05, 1.10], [1, 1, 1], [1.30, 1.10, 1.20]]) AS fit
FROM leads
