-- The AUC as the Mann-Whitney statistic of the mid-ranks.
-- Uses: usable_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mid_rank
    FROM usable_scores
)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY run_id
