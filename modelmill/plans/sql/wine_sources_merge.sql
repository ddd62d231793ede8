SELECT * EXCLUDE (copies), (quality > 4)::INT + (quality > 6)::INT AS quality_class
FROM {{wine_merge_incremental}}
