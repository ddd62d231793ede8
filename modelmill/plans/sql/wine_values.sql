-- One row per wine sample and column; a missing value is null.
SELECT sample_id, feature, feature_no, if(isfinite(raw), raw + 0, NULL) AS value
FROM (SELECT sample_id, COLUMNS(* EXCLUDE (sample_id, winery_id, measured_at))::DOUBLE FROM wine_samples)
UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (sample_id))))
JOIN {{wine_column_names}} USING (feature)
