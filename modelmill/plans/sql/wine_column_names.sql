-- The wine columns in order, with their names in a file's header.
SELECT feature, (place - 1)::INT AS feature_no, if(feature = 'ph', 'pH', replace(feature, '_', ' ')) AS header_name
FROM unnest([
    'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide',
    'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol', 'quality', 'color'
]) WITH ORDINALITY AS names(feature, place)
