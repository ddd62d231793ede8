WITH binned AS (
    SELECT winery_id, feature_no, class,
           greatest(0, ceil(4 * (row_number() OVER (feature_rows ORDER BY value, sample_id) - 1)
                            / greatest(1, count(*) OVER feature_rows - 1)) - 1) AS bin
    FROM {{wine_values}} JOIN {{complete_wine_samples}} USING (sample_id)
    WHERE winery_id IS NOT NULL AND feature NOT IN ('quality', 'color')
    WINDOW feature_rows AS (PARTITION BY winery_id, feature_no)
),
cells AS (
    SELECT winery_id, feature_no, bin, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY winery_id, feature_no) AS total,
           sum(count(*)) OVER (PARTITION BY winery_id, feature_no, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY winery_id, feature_no, class) AS in_class
    FROM binned
    GROUP BY winery_id, feature_no, bin, class
),
entropies AS (
    SELECT winery_id, feature_no, sum(n)::BIGINT AS row_count, count(DISTINCT bin) AS bins,
           -fsum(n / total * log2(in_class / total + 1e-12)) AS of_class,
           -fsum(n / total * log2(in_bin / total + 1e-12)) AS of_bin,
           fsum(n / total * log2((n / in_bin + 1e-12) / (in_class / total + 1e-12))) AS gain
    FROM cells
    GROUP BY winery_id, feature_no
),
scores AS (SELECT *, if(bins > 1, round(gain / of_bin, 12) + 0, 0) AS gain_ratio FROM entropies)
SELECT winery_id, feature, row_count, gain_ratio,
       row_number() OVER (PARTITION BY winery_id ORDER BY gain_ratio DESC, feature_no)::INT AS rating_no
FROM scores JOIN {{wine_column_names}} USING (feature_no)
