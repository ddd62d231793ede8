SELECT feature AS column_name, value AS mode_value, count(value) AS mode_count
FROM {{credit_values}}
GROUP BY feature, value
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(value) DESC, value) = 1
