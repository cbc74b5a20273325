-- Both models' forecasts for every evening of the merged warehouse.
-- Uses: merged_as_readings AS readings, training_table AS evening_archive
-- Uses: evening_inputs AS model_inputs, model_probabilities, feature_names
WITH answers AS (
    SELECT id.local_date, id.station_id,
           round_even(max(probability) FILTER (model_name = 'logistic'), 4) AS logistic_probability,
           round_even(max(probability) FILTER (model_name = 'random_forest'), 4) AS forest_probability
    FROM model_probabilities
    GROUP BY ALL
), evenings AS (
    SELECT local_date, station_id, is_foggy_at_7pm,
           list_position(list_value(UNPACK(COLUMNS(
               * EXCLUDE (local_date, station_id, season, is_foggy_at_7pm, fog_fraction)
           )::DOUBLE)), NULL) AS position
    FROM evening_archive
)
SELECT local_date, station_id, is_foggy_at_7pm, logistic_probability, forest_probability,
       feature AS failed_field,
       local_date = max(local_date) OVER (PARTITION BY station_id) AS is_latest
FROM evenings
LEFT JOIN answers USING (local_date, station_id)
LEFT JOIN feature_names USING (position)
