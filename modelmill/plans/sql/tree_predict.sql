SELECT sample_id, node_id AS leaf_id, leaf_class AS prediction
FROM wine_samples
LEFT JOIN (SELECT * FROM {{tree_visits}} JOIN tree_nodes USING (node_id) WHERE left_id IS NULL) USING (sample_id)
