WITH counts AS (
    SELECT node_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY node_id) AS total
    FROM {{tree_visits}} JOIN {{complete_wine_samples}} USING (sample_id)
    GROUP BY node_id, class
),
nodes AS (
    SELECT node_id, feature, left_id, right_id, coalesce(-sum(n * log2(n / total)), 0) AS impurity
    FROM tree_nodes LEFT JOIN counts USING (node_id)
    GROUP BY ALL
),
decreases AS (
    SELECT parent.feature, sum(parent.impurity - on_left.impurity - on_right.impurity) AS decrease
    FROM nodes AS parent
    JOIN nodes AS on_left ON on_left.node_id = parent.left_id
    JOIN nodes AS on_right ON on_right.node_id = parent.right_id
    GROUP BY parent.feature
),
shares AS (
    SELECT feature, feature_no, coalesce(round(decrease / nullif(sum(decrease) OVER (), 0), 12), 0) AS importance
    FROM {{wine_column_names}} LEFT JOIN decreases USING (feature)
    WHERE feature <> 'quality'
)
SELECT feature, importance, row_number() OVER (ORDER BY importance DESC, feature_no)::INT AS rating_no
FROM shares
