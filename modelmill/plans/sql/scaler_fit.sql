SELECT feature, count(value) AS value_count, avg(value) AS mean_value,
       if(min(value) = max(value), 1, stddev_pop(value)) AS std_value
FROM {{wine_values}}
WHERE feature <> 'quality'
GROUP BY feature
