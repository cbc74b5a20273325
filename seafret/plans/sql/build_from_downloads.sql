-- The training table of the downloaded reports.
-- Uses: downloads_as_readings AS readings, training_table
SELECT * FROM training_table
