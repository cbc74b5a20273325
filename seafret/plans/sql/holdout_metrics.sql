-- Each run's confusion matrix and what follows from it.
-- Uses: usable_scores
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       (tn + tp) / n_rows AS accuracy,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM usable_scores
GROUP BY run_id
