SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
       nullif(corr(a.value, b.value), 'nan') AS correlation
FROM {{wine_values}} AS a JOIN {{wine_values}} AS b USING (sample_id)
GROUP BY ALL
