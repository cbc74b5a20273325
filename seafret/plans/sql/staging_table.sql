-- Each reading with whole-foot altitudes, both wall clocks and metric units.
SELECT * EXCLUDE (feels_like_f, loaded_at)
         REPLACE (try_cast(round(sky_altitude_1_ft) AS BIGINT) AS sky_altitude_1_ft,
                  try_cast(round(sky_altitude_2_ft) AS BIGINT) AS sky_altitude_2_ft,
                  try_cast(round(sky_altitude_3_ft) AS BIGINT) AS sky_altitude_3_ft),
       timezone('UTC', timestamp) AS timestamp_dt,
       timestamp_dt::DATE AS date,
       hour(timestamp_dt)::INTEGER AS hour_of_day,
       dayofweek(timestamp_dt)::INTEGER + 1 AS day_of_week,
       timezone('America/Los_Angeles', timestamp) AS timestamp_local,
       timestamp_local::DATE AS local_date,
       hour(timestamp_local)::INTEGER AS local_hour_of_day,
       dayofweek(timestamp_local)::INTEGER + 1 AS local_day_of_week,
       wind_speed_kt / 1.94384 AS wind_speed_mps,
       wind_gust_kt / 1.94384 AS wind_gust_mps,
       if(isfinite(temp_f * 5), (temp_f - 32) * 5 / 9, NULL) AS temp_c,
       if(isfinite(dewpoint_f * 5), (dewpoint_f - 32) * 5 / 9, NULL) AS dewpoint_c,
       if(isfinite(visibility_miles * 1.60934), visibility_miles * 1.60934, NULL) AS visibility_km
FROM readings
