-- The labels of the training table over the early readings.
-- Uses: early_readings AS readings, training_table
SELECT local_date, station_id, is_foggy_at_7pm AS first_label FROM training_table
