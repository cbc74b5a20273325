-- Each evening's best candidate with the evening's label, joined to the labelled day before.
-- Uses: features_table
WITH evening_rows AS (
    SELECT *, avg(is_foggy::INTEGER) OVER (PARTITION BY station_id, local_date) AS fog_fraction
    FROM features_table
    WHERE timestamp_local::TIME >= TIME '18:30:00' AND timestamp_local::TIME < TIME '21:00:00'
), days AS (
    SELECT DISTINCT ON (station_id, local_date)
           local_date, station_id, temp_c, dewpoint_c, humidity_percent, wind_speed_mps,
           wind_direction_deg, visibility_km, altimeter_inhg, precip_1hr_in,
           COLUMNS('^(temp_c|humidity|visibility)_lag_1hr|_delta_|_avg_'), is_night, season, month,
           fog_fraction >= 0.7 AS is_foggy_at_7pm, fog_fraction
    FROM evening_rows
    WHERE temp_c + humidity_percent + visibility_km IS NOT NULL
    ORDER BY local_hour_of_day <> 19, timestamp, reading_id
)
SELECT days.*, eve.temp_c AS temp_c_7pm_yesterday, eve.dewpoint_c AS dewpoint_c_7pm_yesterday,
       eve.humidity_percent AS humidity_7pm_yesterday,
       eve.visibility_km AS visibility_7pm_yesterday,
       eve.is_foggy_at_7pm AS is_foggy_at_7pm_yesterday
FROM days
LEFT JOIN days eve
  ON eve.station_id = days.station_id AND eve.local_date + 1 = days.local_date
 AND eve.fog_fraction IS NOT NULL
