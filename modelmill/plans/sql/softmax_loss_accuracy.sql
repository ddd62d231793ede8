WITH entries AS (
    SELECT *, list_transform(logits, lambda logit: exp(logit::DOUBLE - list_max(logits)::DOUBLE)) AS powers
    FROM {{digit_entries}}
)
SELECT run_id, epoch_no, split_name, count(*) AS row_count, avg((actual = prediction)::INT) AS accuracy,
       round(avg(-ln(powers[actual + 1] / list_sum(powers) + 1e-12)), 9) + 0 AS loss
FROM entries
GROUP BY ALL
