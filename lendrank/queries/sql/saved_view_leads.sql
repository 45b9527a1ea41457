-- uses: leads
SELECT view_id, customer_id, rank, count(rank) OVER (PARTITION BY view_id) AS shown_count,
    (SELECT count(*) FROM leads) AS total_count
FROM saved_views LEFT JOIN leads
    ON coalesce(product, 'all') IN ('all', preferred_product)
    AND coalesce(occupation, 'all') IN ('all', occupation_type)
    AND contains(customer_id, upper(regexp_replace(coalesce(id_search, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
