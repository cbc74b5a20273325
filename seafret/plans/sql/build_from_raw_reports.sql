-- The training table of the clean reports.
-- Uses: reports_as_readings AS readings, training_table
SELECT * FROM training_table
