-- Every saved model's probability for each row of model_inputs (id, features).
WITH RECURSIVE asked AS (
    SELECT *, unnest((SELECT list(model_name) FROM saved_models)) AS model_name FROM model_inputs
), scaled AS (
    SELECT id, model_name, coefficients, intercept,
           [(asked.features[i] - means[i]) / scales[i] FOR i IN range(1, 25)] AS z
    FROM asked
    JOIN saved_models USING (model_name)
), nodes AS (
    SELECT tree_id, generate_subscripts(threshold, 1) - 1 AS node,
           unnest(split_feature) AS feature, unnest(threshold) AS cut,
           unnest(left_child) AS low, unnest(right_child) AS high, unnest(fog_share) AS share
    FROM saved_trees
), walks AS (
    SELECT id, model_name, z, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS node
    FROM scaled
    WHERE len(coefficients) = 0
    UNION ALL
    SELECT id, model_name, z, tree_id, if(z[feature + 1] <= cut, low, high)
    FROM walks
    JOIN nodes USING (tree_id, node)
    WHERE feature >= 0
)
SELECT id, model_name, avg(share) AS probability
FROM walks
JOIN nodes USING (tree_id, node)
WHERE feature < 0
GROUP BY id, model_name
UNION ALL
SELECT id, model_name,
       1 / (1 + exp(-intercept - list_sum([coefficients[i] * z[i] FOR i IN range(1, 25)])))
FROM scaled
WHERE len(coefficients) > 0
