-- Every node of the stored tree that each wine sample passes.
WITH RECURSIVE sample_values AS (SELECT * FROM {{wine_values}} WHERE value IS NOT NULL),
visits AS (
    SELECT sample_id, (
        SELECT node_id FROM tree_nodes
        EXCEPT SELECT left_id FROM tree_nodes
        EXCEPT SELECT right_id FROM tree_nodes
    ) AS node_id
    FROM wine_samples
    UNION ALL
    SELECT sample_id, if(value <= threshold, left_id, right_id)
    FROM visits JOIN tree_nodes USING (node_id) JOIN sample_values USING (sample_id, feature)
)
SELECT * FROM visits
