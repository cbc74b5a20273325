-- The scores of each two models on the same complete evening.
-- Uses: complete_evenings AS evening_archive, score_archive
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_rows,
       count(*) FILTER (a.prediction = label AND b.prediction <> label) AS only_a_right,
       count(*) FILTER (a.prediction <> label AND b.prediction = label) AS only_b_right,
       count(*) FILTER (a.prediction <> label AND b.prediction <> label) AS both_wrong,
       avg((a.probability - label) ** 2) AS brier_a, avg((b.probability - label) ** 2) AS brier_b,
       avg(abs(a.probability - b.probability)) AS mean_abs_difference
FROM score_archive a
JOIN score_archive b USING (local_date, station_id, label)
WHERE a.model_name < b.model_name
GROUP BY 1, 2
