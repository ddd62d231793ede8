SELECT winery_id, count(*) AS row_count, avg((estimate - quality) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(estimate - quality)) AS mae, 1 - mse / nullif(var_pop(quality), 0) AS r2
FROM wine_samples JOIN {{wine_score}} USING (sample_id)
WHERE estimate IS NOT NULL AND quality IS NOT NULL
GROUP BY winery_id
