WITH links AS (SELECT * FROM {{dense_links}} WHERE model_name = 'wine_mlp'),
inputs AS (
    SELECT sample_id, input_no AS unit, (value - mean_value) / std_value AS signal
    FROM {{wine_values}} JOIN model_scalers USING (feature)
    WHERE model_name = 'wine_mlp' AND input_no IS NOT NULL
    QUALIFY count(value) OVER (PARTITION BY sample_id) = 7
),
first_hidden AS (
    SELECT sample_id, next_unit AS unit, tanh(sum(signal * weight) + any_value(bias)) AS signal
    FROM inputs JOIN links USING (unit)
    WHERE layer = 1
    GROUP BY sample_id, next_unit
),
second_hidden AS (
    SELECT sample_id, next_unit AS unit, tanh(sum(signal * weight) + any_value(bias)) AS signal
    FROM first_hidden JOIN links USING (unit)
    WHERE layer = 2
    GROUP BY sample_id, next_unit
),
outputs AS (
    SELECT sample_id, next_unit AS unit, sum(signal * weight) + any_value(bias) AS signal
    FROM second_hidden JOIN links USING (unit)
    WHERE layer = 3
    GROUP BY sample_id, next_unit
),
target AS (SELECT * FROM model_scalers WHERE model_name = 'wine_mlp' AND feature = 'quality')
SELECT sample_id, signal * (SELECT std_value FROM target) + (SELECT mean_value FROM target) AS estimate
FROM wine_samples LEFT JOIN outputs USING (sample_id)
