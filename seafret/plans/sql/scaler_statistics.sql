-- The mean and population deviation of each feature on the complete evenings.
-- Uses: complete_evenings AS evening_archive, evening_inputs, feature_names
WITH cells AS (
    SELECT unnest(features) AS x, generate_subscripts(features, 1) AS position FROM evening_inputs
)
SELECT feature, feature_names.position, count(x) AS n_rows, avg(x) AS mean,
       if(count(DISTINCT x) = 1, 0, stddev_pop(x)) AS std, if(std = 0, 1, std) AS scale
FROM feature_names
LEFT JOIN cells USING (position)
GROUP BY 1, 2
