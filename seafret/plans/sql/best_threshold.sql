-- The point of each ROC curve with the highest F1.
-- Uses: roc_curve_points AS points, holdout_metrics AS usual
SELECT DISTINCT ON (run_id) run_id, threshold, points.tp, points.fp,
       usual.tp + usual.fn - points.tp AS fn,
       2 * points.tp / (points.tp + points.fp + usual.tp + usual.fn) AS f1,
       2 * usual.tp / (2 * usual.tp + usual.fp + usual.fn) AS default_f1
FROM points
JOIN usual USING (run_id)
WHERE usual.tp + usual.fn > 0
ORDER BY f1 DESC, threshold DESC
