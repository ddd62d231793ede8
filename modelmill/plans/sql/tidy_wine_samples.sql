-- The wine samples with null for every missing measure.
SELECT sample_id, winery_id, measured_at,
       nullif(nullif(nullif(COLUMNS(* EXCLUDE (sample_id, winery_id, measured_at, quality, color)) + 0,
                            'nan'), 'inf'), '-inf') AS '\0',
       quality, color
FROM wine_samples
