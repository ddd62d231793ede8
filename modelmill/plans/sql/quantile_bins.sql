WITH ranked AS (
    SELECT *, row_number() OVER (feature_rows ORDER BY value NULLS LAST, sample_id) AS rank_no,
           count(value) OVER feature_rows AS total
    FROM {{wine_values}}
    WHERE feature <> 'quality'
    WINDOW feature_rows AS (PARTITION BY feature_no)
)
SELECT sample_id,
       list(if(value IS NULL, NULL, greatest(0, ceil(4 * (rank_no - 1) / greatest(1, total - 1)) - 1))::INT
            ORDER BY feature_no) AS bins
FROM ranked
GROUP BY sample_id
