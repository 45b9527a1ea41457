-- uses: labelled_intent
SELECT least(floor(10 * p), 9)::INT AS bucket, count(*) AS n_customers, avg(p) AS mean_probability,
    avg(y) AS application_rate, avg((p - y) ^ 2) AS brier_score
FROM labelled_intent GROUP BY bucket
