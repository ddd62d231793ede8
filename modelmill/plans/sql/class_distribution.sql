SELECT (quality > 4)::INT + (quality > 6)::INT AS quality_class, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM wine_samples
WHERE quality IS NOT NULL
GROUP BY quality_class
