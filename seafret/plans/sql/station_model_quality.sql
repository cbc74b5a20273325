-- Accuracy, Brier score and mid-rank AUC per run and station.
-- Uses: usable_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, station_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, station_id, score) - 1) / 2 AS mid_rank
    FROM usable_scores
), cards AS (
    SELECT run_id, station_id, model_name, count(*) AS n_rows, sum(label)::BIGINT AS n_foggy,
           count(*) FILTER (label = prediction) / n_rows AS accuracy,
           avg((score - label) ** 2) AS brier,
           (sum(mid_rank * label) - n_foggy * (n_foggy + 1) / 2)
               / nullif(n_foggy * (n_rows - n_foggy), 0) AS auc
    FROM ranked
    LEFT JOIN model_runs USING (run_id)
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY run_id
                             ORDER BY accuracy, n_rows DESC, station_id)::INTEGER AS worst_rank
FROM cards
