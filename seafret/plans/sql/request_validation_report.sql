-- The states of each feature over all requests that are JSON objects.
-- Uses: feature_names, request_features
WITH classed AS (
    SELECT *, position = min(position) FILTER (number IS NULL) OVER (PARTITION BY request_id)
                  AS fails_first
    FROM request_features
)
SELECT feature, feature_names.position,
       count(*) FILTER (state = 'missing_field') AS n_missing,
       count(*) FILTER (state = 'number') AS n_number,
       count(*) FILTER (state = 'coerced') AS n_coerced,
       count(*) FILTER (state = 'bad_value') AS n_bad_value,
       count(*) FILTER (fails_first) AS n_first_failure
FROM feature_names
LEFT JOIN classed USING (feature)
GROUP BY 1, 2
