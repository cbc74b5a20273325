-- The valid requests' values against the logistic model's scaler, by UTC month.
-- Uses: validated_requests
WITH scaler AS (
    SELECT unnest(features) AS feature, unnest(means) AS mean, unnest(scales) AS scale,
           generate_subscripts(means, 1) AS position
    FROM saved_models
    WHERE model_name = 'logistic'
), cells AS (
    SELECT date_trunc('month', timezone('UTC', received_at))::DATE AS month_start,
           unnest(features) AS x, generate_subscripts(features, 1) AS position
    FROM validated_requests
    WHERE error_kind IS NULL
)
SELECT month_start, feature, count(*) AS n_requests, avg(x) AS mean_value,
       avg((x - mean) / scale) AS mean_z,
       count(*) FILTER (abs((x - mean) / scale) > 3) AS n_outliers
FROM cells
JOIN scaler USING (position)
GROUP BY month_start, feature
