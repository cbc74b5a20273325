-- Each held-out prediction once, if it has a label and a score.
SELECT DISTINCT *, (score > 0.5)::INTEGER AS prediction
FROM holdout_scores
WHERE label IS NOT NULL AND score IS NOT NULL
