-- Each staged reading with features taken from the list of its own and the 24 earlier rows.
-- Uses: staging_table AS readings, flagged_readings
WITH history AS (
    SELECT * EXCLUDE (pacific, in_evening, lowest_overcast, verdict_without_overcast),
           list_reverse(list({t: temp_c, d: dewpoint_c, h: humidity_percent, w: wind_speed_mps,
                              v: visibility_km})
               OVER (PARTITION BY station_id ORDER BY timestamp NULLS FIRST, reading_id
                     ROWS 24 PRECEDING))[2:] AS ago
    FROM flagged_readings
)
SELECT * EXCLUDE (ago),
       ago[1].t AS temp_c_lag_1hr, ago[1].d AS dewpoint_c_lag_1hr, ago[1].h AS humidity_lag_1hr,
       ago[1].w AS wind_speed_lag_1hr, ago[1].v AS visibility_lag_1hr,
       ago[2].t AS temp_c_lag_2hr, ago[3].t AS temp_c_lag_3hr,
       ago[12].t AS temp_c_lag_12hr, ago[24].t AS temp_c_lag_24hr,
       ago[2].h AS humidity_lag_2hr, ago[3].h AS humidity_lag_3hr,
       ago[12].h AS humidity_lag_12hr, ago[24].h AS humidity_lag_24hr,
       ago[2].v AS visibility_lag_2hr, ago[3].v AS visibility_lag_3hr,
       ago[12].v AS visibility_lag_12hr, ago[24].v AS visibility_lag_24hr,
       temp_c - ago[1].t AS temp_delta_1hr,
       humidity_percent - ago[1].h AS humidity_delta_1hr,
       visibility_km - ago[1].v AS visibility_delta_1hr,
       list_avg([ago[2].t, ago[1].t, temp_c]) AS temp_avg_3hr,
       list_avg([ago[2].h, ago[1].h, humidity_percent]) AS humidity_avg_3hr,
       list_avg([ago[2].v, ago[1].v, visibility_km]) AS visibility_avg_3hr,
       (local_hour_of_day < 6) IS TRUE AS is_night,
       month(local_date)::INTEGER AS month,
       coalesce(['winter', 'spring', 'summer'][month % 12 // 3 + 1], 'fall') AS season
FROM history
