SELECT feature AS column_name, count(DISTINCT value) AS distinct_count, count(DISTINCT value) <= 5 AS few_values
FROM {{credit_values}}
GROUP BY feature
