-- Every report typed, with the number of given cells that came out null.
-- Uses: typed_reports
WITH whole_feet AS (
    SELECT * REPLACE (try_cast(round(sky_altitude_1_ft) AS BIGINT) AS sky_altitude_1_ft,
                      try_cast(round(sky_altitude_2_ft) AS BIGINT) AS sky_altitude_2_ft,
                      try_cast(round(sky_altitude_3_ft) AS BIGINT) AS sky_altitude_3_ft)
    FROM typed_reports
)
SELECT * EXCLUDE (feels_like_f, passes, n_staged_cells_given),
       (n_staged_cells_given - list_count([
           epoch(timestamp), longitude, latitude, temp_f, dewpoint_f, humidity_percent,
           wind_direction_deg, wind_speed_kt, precip_1hr_in, altimeter_inhg, visibility_miles,
           wind_gust_kt, sky_altitude_1_ft, sky_altitude_2_ft, sky_altitude_3_ft
       ]))::INTEGER AS n_failed
FROM whole_feet
