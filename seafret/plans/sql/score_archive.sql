-- The archived evenings under every saved model.
-- Uses: evening_inputs AS model_inputs, model_probabilities
SELECT id.local_date, id.station_id, model_name, probability,
       (probability > 0.5)::INTEGER AS prediction, id.label
FROM model_probabilities
