-- Each run's scores in ten bins.
-- Uses: usable_scores
SELECT run_id, least(floor(score * 10), 9)::INTEGER AS score_bin, count(*) AS n_rows,
       sum(label)::BIGINT AS n_foggy, avg(score) AS mean_score, n_foggy / n_rows AS foggy_share,
       avg((score - label) ** 2) AS brier
FROM usable_scores
GROUP BY 1, 2
