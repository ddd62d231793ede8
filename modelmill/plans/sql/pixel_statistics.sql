SELECT count(*) // 784 AS image_count, avg(level) / 255 AS mean_value,
       if(min(level) = max(level), 1, stddev_pop(level) / 255) AS std_value
FROM (SELECT unnest(pixels) AS level FROM {{valid_images}})
