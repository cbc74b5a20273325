-- Each class that occurs taken as the positive one, then the averages and the accuracy.
-- Uses: usable_scores
WITH involved AS (
    SELECT *, unnest(list_distinct([label, prediction])) AS class FROM usable_scores
), classes AS (
    SELECT run_id, class, count(*) FILTER (label = prediction) AS hits,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class) AS n,
           hits / greatest(predicted, 1) AS p, hits / greatest(n, 1) AS r,
           2 * hits / (predicted + n) AS f
    FROM involved
    GROUP BY run_id, class
)
SELECT run_id, class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, n AS support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT
FROM classes
GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT
FROM classes
GROUP BY run_id
