-- The complete report lines, numbered through all files.
-- Uses: file_lines
SELECT * REPLACE (row_number() OVER (ORDER BY report_id, place) AS report_id) FROM file_lines
