SELECT sample_id, winery_id, measured_at, count(*) OVER same_values AS copies
FROM {{tidy_wine_samples}}
WINDOW same_values AS (
    PARTITION BY fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
                 total_sulfur_dioxide, density, ph, sulphates, alcohol, quality, color
)
QUALIFY sample_id = min(sample_id) OVER same_values
