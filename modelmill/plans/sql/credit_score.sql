WITH links AS (SELECT * FROM {{dense_links}} WHERE model_name = 'credit_mlp'),
inputs AS (
    SELECT account_id, input_no AS unit, (value - mean_value) / std_value AS signal
    FROM {{credit_values}} JOIN model_scalers USING (feature)
    WHERE model_name = 'credit_mlp' AND input_no IS NOT NULL
    QUALIFY count(value) OVER (PARTITION BY account_id) = 15
),
first_hidden AS (
    SELECT account_id, next_unit AS unit, greatest(0, sum(signal * weight) + any_value(bias)) AS signal
    FROM inputs JOIN links USING (unit)
    WHERE layer = 1
    GROUP BY account_id, next_unit
),
second_hidden AS (
    SELECT account_id, next_unit AS unit, greatest(0, sum(signal * weight) + any_value(bias)) AS signal
    FROM first_hidden JOIN links USING (unit)
    WHERE layer = 2
    GROUP BY account_id, next_unit
),
outputs AS (
    SELECT account_id, next_unit AS unit, sum(signal * weight) + any_value(bias) AS signal
    FROM second_hidden JOIN links USING (unit)
    WHERE layer = 3
    GROUP BY account_id, next_unit
),
probabilities AS (SELECT account_id, 1 / (1 + exp(-least(500, greatest(-500, signal)))) AS probability FROM outputs)
SELECT account_id, probability, (probability >= 0.5)::INT AS prediction
FROM credit_accounts LEFT JOIN probabilities USING (account_id)
