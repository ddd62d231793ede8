SELECT winery_id, count(*) AS row_count,
       count(*) FILTER (prediction = (quality > 4)::INT + (quality > 6)::INT) AS correct_count,
       correct_count / row_count AS accuracy
FROM wine_samples JOIN {{tree_predict}} USING (sample_id)
WHERE prediction IS NOT NULL AND quality IS NOT NULL
GROUP BY winery_id
