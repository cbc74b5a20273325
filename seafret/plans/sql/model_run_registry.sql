-- The logged runs with their version and AUC.
-- Uses: roc_auc_by_run
WITH versions AS (
    SELECT run_id, model_name, trained_at,
           row_number() OVER (PARTITION BY model_name ORDER BY trained_at, run_id)::INTEGER
               AS version,
           coalesce(n_positive + n_negative, 0) AS n_scored, auc
    FROM model_runs
    LEFT JOIN roc_auc_by_run USING (run_id)
)
SELECT *, auc IS NOT NULL AND row_number() OVER (PARTITION BY model_name
                                                 ORDER BY auc DESC NULLS LAST, version DESC) = 1
              AS is_best
FROM versions
