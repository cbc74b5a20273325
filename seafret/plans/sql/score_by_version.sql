-- Each request and submitted form under each version, with the saved model that answered.
-- Uses: versioned_inputs, versioned_features AS model_inputs, model_probabilities
WITH saved AS (
    SELECT model_name, regexp_replace(model_name, '(.)_v[0-9]+$', '\1') AS family,
           coalesce(try_cast(regexp_extract(model_name, '._v([0-9]+)$', 1) AS INTEGER), 1) AS number
    FROM saved_models
), asked AS (
    SELECT *, unnest((SELECT list(DISTINCT number) FROM saved)) AS version FROM versioned_inputs
), served AS (
    SELECT *, (SELECT arg_max(model_name, number) FROM saved
               WHERE saved.family = asked.family AND number <= version AND error_kind IS NULL) AS served_by
    FROM asked
)
SELECT source, input_id, version, served_by, round_even(probability, 4) AS probability_of_fog,
       error_kind, failed_field
FROM served
LEFT JOIN model_probabilities ON id = source || input_id AND model_name = served_by
