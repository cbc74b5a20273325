-- The 24 model features in order.
SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INTEGER AS position
FROM (SELECT [
    'temp_c', 'dewpoint_c', 'humidity_percent', 'wind_speed_mps', 'wind_direction_deg',
    'visibility_km', 'altimeter_inhg', 'precip_1hr_in', 'temp_c_lag_1hr', 'humidity_lag_1hr',
    'visibility_lag_1hr', 'temp_delta_1hr', 'humidity_delta_1hr', 'visibility_delta_1hr',
    'temp_avg_3hr', 'humidity_avg_3hr', 'visibility_avg_3hr', 'is_night', 'month',
    'temp_c_7pm_yesterday', 'dewpoint_c_7pm_yesterday', 'humidity_7pm_yesterday',
    'visibility_7pm_yesterday', 'is_foggy_at_7pm_yesterday'
] AS names)
