-- Each request with its chosen model's probability or its error.
-- Uses: validated_requests, request_inputs AS model_inputs, model_probabilities
SELECT request_id, r.model_name, round_even(probability, 4) AS probability_of_fog, error_kind,
       failed_field,
       CASE error_kind WHEN 'bad_body' THEN 'The body is not a JSON object'
                       WHEN 'missing_field' THEN 'Missing field: ''' || failed_field || ''''
                       WHEN 'bad_value' THEN 'Not a finite number: ''' || failed_field || ''''
       END AS error
FROM validated_requests r
LEFT JOIN model_probabilities p ON p.id = request_id AND p.model_name = r.model_name
