WITH long AS (
    SELECT image_id, digit AS class, unnest(range(784))::INT AS pixel_no, unnest(pixels) AS value
    FROM {{valid_images}}
    WHERE digit IS NOT NULL
),
binned AS (
    SELECT pixel_no, class,
           if(count(DISTINCT value) OVER pixel_rows <= 5, value,
              greatest(0, ceil(5 * (row_number() OVER (pixel_rows ORDER BY value, image_id) - 1)
                               / greatest(1, count(*) OVER pixel_rows - 1)) - 1)) AS bin
    FROM long
    WINDOW pixel_rows AS (PARTITION BY pixel_no)
),
cells AS (
    SELECT pixel_no, bin, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY pixel_no) AS total,
           sum(count(*)) OVER (PARTITION BY pixel_no, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY pixel_no, class) AS in_class
    FROM binned
    GROUP BY pixel_no, bin, class
),
entropies AS (
    SELECT pixel_no, sum(n)::BIGINT AS row_count, count(DISTINCT bin) AS bins,
           -fsum(n / total * log2(in_class / total + 1e-12)) AS of_class,
           -fsum(n / total * log2(in_bin / total + 1e-12)) AS of_bin,
           fsum(n / total * log2((n / in_bin + 1e-12) / (in_class / total + 1e-12))) AS gain
    FROM cells
    GROUP BY pixel_no
),
scores AS (SELECT *, if(bins > 1, round(gain / of_bin, 12) + 0, 0) AS gain_ratio FROM entropies)
SELECT pixel_no, gain_ratio, row_number() OVER (ORDER BY gain_ratio DESC, pixel_no)::INT AS rating_no
FROM scores
