-- Each raw report under the clean column names, with whether it passes the strict casts.
-- Uses: parsed_reports
SELECT report_id, texts[1] AS station_id, parsed_time AS timestamp,
       numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS temp_f,
       numbers[4] AS dewpoint_f, numbers[5] AS humidity_percent, numbers[6] AS wind_direction_deg,
       numbers[7] AS wind_speed_kt, numbers[8] AS precip_1hr_in, numbers[9] AS altimeter_inhg,
       numbers[10] AS visibility_miles, numbers[11] AS wind_gust_kt,
       texts[2] AS sky_cover_1, texts[3] AS sky_cover_2, texts[4] AS sky_cover_3,
       numbers[12] AS sky_altitude_1_ft, numbers[13] AS sky_altitude_2_ft,
       numbers[14] AS sky_altitude_3_ft, texts[5] AS weather_codes, numbers[15] AS feels_like_f,
       (coalesce(valid, '') = '' OR parsed_time IS NOT NULL)
           AND len([c FOR c IN cells IF c NOT IN ('', 'M')]) = list_count(numbers) AS passes,
       len([c FOR c IN cells[:14] || [valid] IF c NOT IN ('', 'M')]) AS n_staged_cells_given
FROM parsed_reports
