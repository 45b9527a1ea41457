-- uses: request_phrase_tags
WITH similarities AS (
    SELECT request_id, prototype_id, tag_group, tag_name,
        sum(a * b) / (sqrt(sum(a * a)) * sqrt(sum(b * b)) + 1e-8) AS similarity
    FROM (
        SELECT request_id, prototype_id, tag_group, tag_name,
            unnest(r.embedding)::DOUBLE AS a, unnest(p.embedding)::DOUBLE AS b
        FROM lead_requests r JOIN tag_prototypes p ON len(r.embedding) = len(p.embedding))
    GROUP BY ALL HAVING bool_and(isfinite(a * b) IS TRUE)
), nearest AS (
    SELECT request_id,
        first(tag_name ORDER BY similarity DESC, prototype_id) FILTER (tag_group = 'product') AS near_product,
        first(tag_name ORDER BY similarity DESC, prototype_id) FILTER (tag_group = 'occupation') AS near_occupation
    FROM similarities WHERE similarity > 0.45 GROUP BY request_id
)
SELECT request_id, coalesce(t.product, near_product) AS product,
    if(t.product IS NOT NULL, 'phrase', if(near_product IS NOT NULL, 'embedding', 'none')) AS product_source,
    coalesce(t.occupation, near_occupation) AS occupation,
    if(t.occupation IS NOT NULL, 'phrase', if(near_occupation IS NOT NULL, 'embedding', 'none')) AS occupation_source
FROM request_phrase_tags t LEFT JOIN nearest USING (request_id)
