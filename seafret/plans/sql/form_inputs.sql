-- Each submitted form without a blank, completed to the 24 features.
SELECT DISTINCT {form_id: form_id, humidity: humidity_percent} AS id,
       [temp_c, dewpoint_c, humidity_percent, wind_speed_mps, wind_direction_deg, visibility_km,
        altimeter_inhg, precip_1hr_in, temp_c, humidity_percent, visibility_km, 0, 0, 0,
        temp_c, humidity_percent, visibility_km, 1, 11,
        temp_c, dewpoint_c, humidity_percent, visibility_km, 1] AS features
FROM whatif_forms
WHERE n_clicks <> 0 AND COLUMNS(*) IS NOT NULL
