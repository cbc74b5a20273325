-- Each distinct clean line of the accepted downloads.
-- Uses: ingest_station_files
SELECT DISTINCT * EXCLUDE (attempt_id) FROM ingest_station_files
