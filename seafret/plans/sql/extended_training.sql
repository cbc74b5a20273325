-- The training table with the trends of each evening's chosen reading.
-- Uses: training_table, evening_candidates_view, pressure_trend, fog_history, long_range_deltas
SELECT training_table.*, pressure_delta_3, foggy_share_24,
       temp_delta_6h, humidity_delta_6h, visibility_delta_6h,
       temp_delta_12h, humidity_delta_12h, visibility_delta_12h
FROM training_table
JOIN evening_candidates_view USING (local_date, station_id)
JOIN pressure_trend USING (reading_id)
JOIN fog_history USING (reading_id)
JOIN long_range_deltas USING (reading_id)
WHERE candidate_rank = 1
