-- The requests of each UTC hour by outcome.
-- Uses: validated_requests
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS n_requests, count(*) - count(error_kind) AS n_ok,
       count(*) FILTER (error_kind = 'bad_body') AS n_bad_body,
       count(*) FILTER (error_kind = 'missing_field') AS n_missing_field,
       count(*) FILTER (error_kind = 'bad_value') AS n_bad_value,
       count(*) FILTER (error_kind IS NULL AND model_name = 'random_forest') AS n_forest
FROM validated_requests
GROUP BY 1
