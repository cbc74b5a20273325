-- The window features of every reading.
-- Uses: features_table
SELECT reading_id, station_id, timestamp, is_foggy, COLUMNS('_(lag|delta|avg)_')
FROM features_table
