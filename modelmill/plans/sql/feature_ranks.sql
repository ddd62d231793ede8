SELECT sample_id, feature, row_number() OVER (PARTITION BY feature ORDER BY value, sample_id) AS rank_no
FROM {{wine_values}}
WHERE value IS NOT NULL AND feature <> 'quality'
