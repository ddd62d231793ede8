-- Every weight of the dense layers, from one unit to another, with the bias of the unit that it feeds.
SELECT w.model_name, w.tensor_name[2:]::INT AS layer, (place - 1) // w.shape[2] AS unit,
       (place - 1) % w.shape[2] AS next_unit, weight, b.weights[(place - 1) % w.shape[2] + 1] AS bias
FROM net_weights AS w
JOIN net_weights AS b ON b.model_name = w.model_name AND b.tensor_name = 'b' || w.tensor_name[2:],
     unnest(w.weights) WITH ORDINALITY AS entries(weight, place)
WHERE len(w.shape) = 2
