SELECT feature, count(*) - count(value) AS missing_count, count(value) AS value_count, avg(value) AS mean_value,
       if(min(value) = max(value), 1, stddev_pop(value)) AS std_value
FROM {{credit_values}}
WHERE feature <> 'default_next_month'
GROUP BY feature
