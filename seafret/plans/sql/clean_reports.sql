-- The reports that pass the strict casts.
-- Uses: typed_reports
SELECT * EXCLUDE (passes, n_staged_cells_given) FROM typed_reports WHERE passes
