WITH long AS (
    SELECT line_id, trunc(default_next_month) AS class, feature_no, value
    FROM {{credit_export_clean}}
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (line_id, default_next_month))))
    JOIN {{credit_column_names}} USING (feature)
),
redundant AS (
    SELECT later.feature_no
    FROM long AS earlier JOIN long AS later ON earlier.line_id = later.line_id AND earlier.feature_no < later.feature_no
    GROUP BY earlier.feature_no, later.feature_no
    HAVING isfinite(corr(earlier.value, later.value)) AND abs(corr(earlier.value, later.value)) > 0.90
),
binned AS (
    SELECT feature_no, class,
           if(count(DISTINCT value) OVER feature_rows <= 5, trunc(value),
              greatest(0, ceil(5 * (row_number() OVER (feature_rows ORDER BY value, line_id) - 1)
                               / greatest(1, count(*) OVER feature_rows - 1)) - 1)) AS bin
    FROM long
    WHERE feature_no NOT IN (SELECT feature_no FROM redundant)
    WINDOW feature_rows AS (PARTITION BY feature_no)
),
cells AS (
    SELECT feature_no, bin, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY feature_no) AS total,
           sum(count(*)) OVER (PARTITION BY feature_no, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY feature_no, class) AS in_class
    FROM binned
    GROUP BY feature_no, bin, class
),
entropies AS (
    SELECT feature_no, sum(n)::BIGINT AS row_count, count(DISTINCT bin) AS bins,
           -fsum(n / total * log2(in_class / total + 1e-12)) AS of_class,
           -fsum(n / total * log2(in_bin / total + 1e-12)) AS of_bin,
           fsum(n / total * log2((n / in_bin + 1e-12) / (in_class / total + 1e-12))) AS gain
    FROM cells
    GROUP BY feature_no
),
scores AS (SELECT *, if(bins > 1, round(gain / of_bin, 12) + 0, 0) AS gain_ratio FROM entropies),
rated AS (SELECT *, row_number() OVER (ORDER BY gain_ratio DESC, feature_no)::INT AS rating_no FROM scores)
SELECT feature, rating_no IS NULL AS dropped, gain_ratio, rating_no, coalesce(rating_no <= 15, false) AS selected
FROM {{credit_column_names}} LEFT JOIN rated USING (feature_no)
WHERE feature <> 'default_next_month'
