-- Every saved model on the complete evenings of the readings, month by month.
-- Uses: complete_training AS evening_archive, score_archive
WITH monthly AS (
    SELECT * REPLACE (round(probability, 12) AS probability),
           date_trunc('month', local_date)::DATE AS month_start
    FROM score_archive
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start, model_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY month_start, model_name, probability) - 1) / 2 AS place
    FROM monthly
)
SELECT month_start, model_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_foggy,
       avg((prediction = label)::INTEGER) AS accuracy, avg((probability - label) ** 2) AS brier,
       (sum(place * label) - n_foggy * (n_foggy + 1) / 2)
           / nullif(n_foggy * (n_rows - n_foggy), 0) AS auc
FROM ranked
GROUP BY 1, 2
