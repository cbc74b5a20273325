-- The rows at or above each distinct score.
-- Uses: usable_scores
SELECT DISTINCT run_id, score AS threshold,
       sum(label) OVER above::BIGINT AS tp, sum(1 - label) OVER above::BIGINT AS fp,
       tp / nullif(sum(label) OVER run, 0) AS tpr, fp / nullif(sum(1 - label) OVER run, 0) AS fpr
FROM usable_scores
WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY score DESC)
