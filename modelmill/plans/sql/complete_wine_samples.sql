-- The wine samples without a missing value, with their quality class.
SELECT sample_id, winery_id, (quality > 4)::INT + (quality > 6)::INT AS class
FROM {{tidy_wine_samples}}
WHERE COLUMNS(* EXCLUDE (winery_id, measured_at)) IS NOT NULL
