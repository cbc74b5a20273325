-- The evening readings, with those that have all core sensors ranked.
-- Uses: flagged_readings
WITH evening_rows AS (
    SELECT *, abs(hour(pacific) - 19)::INTEGER AS hour_diff,
           temp_f + humidity_percent + visibility_miles IS NOT NULL AS is_candidate
    FROM flagged_readings
    WHERE in_evening
)
SELECT reading_id, pacific::DATE AS local_date, station_id, pacific AS timestamp_local, hour_diff,
       if(is_candidate,
          row_number() OVER (PARTITION BY station_id, pacific::DATE, is_candidate
                             ORDER BY hour_diff, timestamp, reading_id)::INTEGER,
          NULL) AS candidate_rank
FROM evening_rows
