SELECT DISTINCT * EXCLUDE (sample_id, winery_id, measured_at)
FROM {{tidy_wine_samples}}
