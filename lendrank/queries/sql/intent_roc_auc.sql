-- uses: labelled_intent
WITH members AS (
    SELECT p, y, unnest(['all',
        if(occupation_type IN ('salaried', 'self_employed', 'business_owner'), occupation_type, 'other')]) AS segment
    FROM labelled_intent
), midranks AS (
    SELECT *,
        rank() OVER (PARTITION BY segment ORDER BY p) + (count(*) OVER (PARTITION BY segment, p) - 1) / 2 AS midrank
    FROM members
)
SELECT segment, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
    (sum(midrank * y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM unnest(['all', 'salaried', 'self_employed', 'business_owner', 'other']) segments(segment)
LEFT JOIN midranks USING (segment) GROUP BY segment
