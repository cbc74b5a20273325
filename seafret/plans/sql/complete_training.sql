-- The rows of the training table without any null.
-- Uses: training_table
SELECT * FROM training_table WHERE COLUMNS(*) IS NOT NULL
