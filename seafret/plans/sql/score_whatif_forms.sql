-- Each submitted form with the logistic model's answer or its first blank.
-- Uses: form_inputs AS model_inputs, model_probabilities, feature_names
WITH submitted AS (
    SELECT DISTINCT form_id,
           list_position([temp_c, dewpoint_c, humidity_percent, wind_speed_mps, wind_direction_deg,
                          visibility_km, altimeter_inhg, precip_1hr_in], NULL) AS position
    FROM whatif_forms
    WHERE n_clicks <> 0
)
SELECT form_id, round_even(probability, 4) AS probability_of_fog,
       printf('%.2f%%', probability_of_fog * 100) AS percent_text, feature AS failed_field
FROM submitted
LEFT JOIN feature_names USING (position)
LEFT JOIN model_probabilities ON id.form_id = form_id AND model_name = 'logistic'
