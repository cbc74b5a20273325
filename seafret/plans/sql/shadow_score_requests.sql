-- Each valid request's served probability beside that of every other saved model.
-- Uses: validated_requests, request_inputs AS model_inputs, model_probabilities
SELECT served.model_name AS served_model, shadow.model_name AS shadow_model,
       count(*) AS n_requests,
       count(*) FILTER (served.probability <= 0.5 AND shadow.probability > 0.5) AS n_to_foggy,
       count(*) FILTER (served.probability > 0.5 AND shadow.probability <= 0.5) AS n_to_clear,
       avg(shadow.probability - served.probability) AS mean_change,
       max(abs(shadow.probability - served.probability)) AS largest_change
FROM validated_requests request
JOIN model_probabilities served ON served.id = request_id AND served.model_name = request.model_name
JOIN model_probabilities shadow ON shadow.id = request_id AND shadow.model_name <> served.model_name
GROUP BY 1, 2
