SELECT feature AS column_name, feature_no AS column_no, count(*) AS row_count, count(*) - count(value) AS missing_count
FROM {{credit_values}}
GROUP BY feature, feature_no
