-- Every split above every leaf: which way the path goes, and the share of the training rows that went that way.
-- uses: tree_nodes
WITH RECURSIVE edges AS (
    SELECT p.tree_id, p.place AS parent, c.place AS child, p.feature, p.threshold, p.null_left,
        c.place = p.left_node AS goes_left, c.cover / p.cover AS share
    FROM tree_nodes p JOIN tree_nodes c ON c.tree_id = p.tree_id AND c.place IN (p.left_node, p.right_node)
), on_path AS (
    SELECT tree_id, place AS leaf, place AS child FROM tree_nodes WHERE feature IS NULL
    UNION ALL
    SELECT tree_id, leaf, parent FROM on_path JOIN edges USING (tree_id, child)
)
SELECT *, 1 << (dense_rank() OVER (PARTITION BY tree_id, leaf ORDER BY feature) - 1) AS feature_bit
FROM on_path JOIN edges USING (tree_id, child)
