-- The training table built from scratch, beside the first build's labels.
-- Uses: training_table, first_build
SELECT training_table.*, first_build.station_id IS NOT NULL AS in_first_build, first_label
FROM training_table
LEFT JOIN first_build USING (local_date, station_id)
