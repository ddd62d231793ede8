WITH RECURSIVE paths AS (
    SELECT node_id, []::STRUCT(feature VARCHAR, side VARCHAR, threshold DOUBLE)[] AS conditions
    FROM (SELECT node_id FROM tree_nodes EXCEPT SELECT left_id FROM tree_nodes EXCEPT SELECT right_id FROM tree_nodes)
    UNION ALL
    SELECT if(side = '<=', left_id, right_id), list_append(conditions, struct_pack(feature, side, threshold))
    FROM paths JOIN (SELECT *, unnest(['<=', '>']) AS side FROM tree_nodes WHERE left_id IS NOT NULL) USING (node_id)
),
reached AS (
    SELECT leaf_id AS node_id, (quality > 4)::INT + (quality > 6)::INT AS class
    FROM {{tree_predict}} JOIN wine_samples USING (sample_id)
)
SELECT node_id AS leaf_id, leaf_class, conditions, count(class) AS row_count,
       count(*) FILTER (class = leaf_class) AS correct_count
FROM paths JOIN tree_nodes USING (node_id) LEFT JOIN reached USING (node_id)
WHERE left_id IS NULL
GROUP BY ALL
