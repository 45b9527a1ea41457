-- Shapley's formula leaf by leaf, over every coalition of the other features on the leaf's path.
-- uses: leaf_conditions, income_inputs, intent_inputs
WITH players AS (
    SELECT tree_id, leaf, feature, feature_bit, product(share) AS share, count(*) OVER (PARTITION BY tree_id, leaf) AS n
    FROM leaf_conditions GROUP BY tree_id, leaf, feature, feature_bit
), coalitions AS (
    SELECT tree_id, leaf, coalition, bit_count(coalition)::INT AS size,
        product(if(coalition & feature_bit = 0, share, 1)) AS share_outside
    FROM (SELECT *, unnest(range(1 << n)) AS coalition FROM players) GROUP BY ALL
), unmet AS (
    SELECT customer_id, tree_id, leaf,
        bit_or(if(coalesce(value <= threshold, null_left) = goes_left, 0, feature_bit)) AS unmet_bits
    FROM leaf_conditions JOIN (
        SELECT customer_id, feature, value FROM income_inputs
        UNION ALL SELECT customer_id, feature, value FROM intent_inputs
    ) USING (feature) GROUP BY ALL
), leaves AS (
    SELECT tree_id, place AS leaf, model_name, leaf_value FROM tree_nodes WHERE feature IS NULL
), credits AS (
    SELECT tree_id, leaf, unmet_bits, feature,
        sum(gamma(size + 1) * gamma(n - size) / gamma(n + 1) * leaf_value * share_outside / share
            * ((unmet_bits & feature_bit = 0)::INT - share)) AS credit
    FROM (SELECT DISTINCT tree_id, leaf, unmet_bits FROM unmet)
    JOIN players USING (tree_id, leaf) JOIN coalitions USING (tree_id, leaf) JOIN leaves USING (tree_id, leaf)
    WHERE coalition & (unmet_bits | feature_bit) = 0 GROUP BY ALL
), totals AS (
    SELECT customer_id, feature, sum(credit) AS total
    FROM unmet JOIN credits USING (tree_id, leaf, unmet_bits) GROUP BY ALL
), bases AS (
    SELECT model_name, sum(leaf_value * coalesce(share_outside, 1)) AS base_value
    FROM leaves LEFT JOIN (SELECT * FROM coalitions WHERE size = 0) USING (tree_id, leaf) GROUP BY model_name
)
SELECT customer_id, model_name, feature, coalesce(total, 0) AS contribution, base_value
FROM (SELECT customer_id, unnest((SELECT list(feature) FROM model_features)) AS feature FROM customer_master)
JOIN model_features USING (feature) JOIN bases USING (model_name) LEFT JOIN totals USING (customer_id, feature)
