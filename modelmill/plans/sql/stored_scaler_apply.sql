WITH scaled AS (
    SELECT *, (value - mean_value) / std_value AS standard
    FROM {{wine_values}} JOIN model_scalers USING (feature)
    WHERE model_name = 'wine_mlp'
)
SELECT sample_id,
       list(standard ORDER BY input_no, feature) FILTER (input_no IS NOT NULL) AS inputs,
       max(standard) FILTER (feature = 'quality') AS scaled_quality,
       max(standard * std_value + mean_value) FILTER (feature = 'quality') AS restored_quality
FROM scaled
GROUP BY sample_id
