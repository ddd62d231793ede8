SELECT line_id, list(feature ORDER BY rating_no) AS feature_names, list(value ORDER BY rating_no) AS features, quality
FROM (SELECT * EXCLUDE (quality_class) FROM {{wine_sources_merge}} WHERE COLUMNS(*) IS NOT NULL)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (line_id, quality))))
JOIN {{wine_feature_rating_job}} USING (feature)
WHERE rating_no <= 7
GROUP BY line_id, quality
