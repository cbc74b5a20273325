-- The warehouse after the merge of all reports, shaped like readings.
-- Uses: merge_reports_into_warehouse
SELECT row_number() OVER () AS reading_id, * EXCLUDE (source_id, action), NULL AS loaded_at
FROM merge_reports_into_warehouse
