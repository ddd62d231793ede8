WITH binned AS (
    SELECT feature, value AS bin, default_next_month AS class
    FROM {{credit_values}} JOIN credit_accounts USING (account_id)
    WHERE feature_no BETWEEN 1 AND 10 AND value IS NOT NULL AND default_next_month IS NOT NULL
),
cells AS (
    SELECT feature, bin, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY feature) AS total,
           sum(count(*)) OVER (PARTITION BY feature, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY feature, class) AS in_class
    FROM binned
    GROUP BY feature, bin, class
),
entropies AS (
    SELECT feature, sum(n)::BIGINT AS row_count, count(DISTINCT bin) AS bins,
           -fsum(n / total * log2(in_class / total + 1e-12)) AS of_class,
           -fsum(n / total * log2(in_bin / total + 1e-12)) AS of_bin,
           fsum(n / total * log2((n / in_bin + 1e-12) / (in_class / total + 1e-12))) AS gain
    FROM cells
    GROUP BY feature
),
scores AS (SELECT *, if(bins > 1, round(gain / of_bin, 12) + 0, 0) AS gain_ratio FROM entropies)
SELECT feature, row_count, round(of_class, 12) AS label_entropy, round(of_bin, 12) AS split_info,
       round(gain, 12) AS info_gain, gain_ratio
FROM scores
