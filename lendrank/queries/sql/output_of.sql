-- The sum of the leaves reached by walking every tree with the given input values.
-- uses: tree_nodes
WITH RECURSIVE walk AS (
    SELECT customer_id, scope, tree_id, 0 AS place
    FROM (SELECT DISTINCT customer_id, scope, model_name FROM $input) JOIN model_trees USING (model_name)
    UNION ALL
    SELECT customer_id, scope, tree_id, if(coalesce(value <= threshold, null_left), left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, place) JOIN $input USING (customer_id, scope, feature)
)
SELECT customer_id, scope, sum(leaf_value ORDER BY tree_id) AS output
FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY ALL
