-- Each request with its model and either its features or its first failure.
-- Uses: request_objects, request_fields, request_features
WITH checked AS (
    SELECT request_id, list(number ORDER BY position) AS features,
           arg_min(state, position) FILTER (number IS NULL) AS failure,
           arg_min(feature, position) FILTER (number IS NULL) AS failed_field
    FROM request_features
    GROUP BY request_id
)
SELECT request_id, received_at, features, failed_field,
       if(object IS NULL, 'bad_body', failure) AS error_kind,
       CASE WHEN request_id IN (SELECT request_id FROM request_fields
                                WHERE name = 'model' AND text = 'random_forest')
            THEN 'random_forest'
            WHEN object IS NOT NULL THEN 'logistic' END AS model_name
FROM request_objects
LEFT JOIN checked USING (request_id)
